"""Copies of the smallest tables with edge-case rows added. All rows here, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.schemas import TABLE_SCHEMAS
from tests.support import records

FIRST_ADDED_LINE = 2**33


def extend(source_dir: str, target_dir: Path, extra_rows: dict[str, list[dict]]) -> str:
    """Copy the tables in random row order, adding ``extra_rows`` with the highest line numbers."""
    for name in TABLE_SCHEMAS:
        new_rows = [
            {"line_no": FIRST_ADDED_LINE + 3 * n, **row}
            for n, row in enumerate(extra_rows.get(name, []))
        ]
        rows = records(source_dir, name) + new_rows
        random.Random(1).shuffle(rows)
        _write(source_dir, target_dir, name, rows)
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        _write(source_dir, target_dir, name, [])
    return str(target_dir)


def _write(source_dir: str, target_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{source_dir}/{name}.parquet")),
        target_dir / f"{name}.parquet",
    )


def _rating_rows(*ratings: tuple) -> list[dict]:
    return [
        {"user_id": user, "business_id": business, "stars": stars}
        for user, business, stars in ratings
    ]


def _file_rows(file_name: str, *lines: str) -> list[dict]:
    return [{"file_name": file_name, "raw_line": line} for line in lines]


def _feed_rows(feed: str, *lines: str) -> list[dict]:
    return [{"feed": feed, "raw_line": line} for line in lines]


def _review_line(**fields: object) -> str:
    return json.dumps(
        {"user_id": "ann", "business_id": "flat", "reviewed_at": "2025-01-05 10:00:00"}
        | fields
    )


def skewed_user_rows(source_dir: str) -> dict[str, list[dict]]:
    """Return rows for two hot-key users. The larger rates every business and has a third of ratings and test pairs."""
    rng = random.Random(2)
    businesses = sorted(
        {row["business_id"] for row in records(source_dir, "ratings")}
    ) + [f"rare{n}" for n in range(500)]

    def generate_ratings(user: str, business_ids: list[str]) -> list[dict]:
        return _rating_rows(
            *[(user, business, rng.randint(1, 5)) for business in business_ids]
        )

    return {
        "ratings": generate_ratings("omnivore", businesses)
        + generate_ratings("runner-up", businesses[::4]),
        "test_pairs": generate_ratings("omnivore", businesses[:150])
        + generate_ratings("runner-up", businesses[:20]),
        "rating_lines": _file_rows(
            "omnivore.csv",
            *[f"omnivore,{business},2.5" for business in businesses[::7]],
        ),
    }


def edge_case_rows() -> dict[str, list[dict]]:
    year_end = datetime(2019, 12, 31, 23, 59, 59, 999_999)
    review = {
        "user_id": "ann",
        "business_id": "flat",
        "stars": 2,
        "reviewed_at": year_end,
    }
    return {
        "ratings": _rating_rows(
            *[("ann", "mixed", 1 + n % 5) for n in range(400)],
            *[(user, "flat", 4) for user in ("ann", "Ann", "bob")],
            ("Ann", "mixed", 1),
            ("bob", "mixed", 2),
            ("bob", "Mixed", 3),
            ("ann", "Mixed", 5),
            ("loner", "island", 5),
        ),
        "test_pairs": _rating_rows(
            *[("ann", "mixed", 1 + n % 5) for n in range(120)],
            ("ann", "mixed", None),
            ("Ann", "Mixed", None),
            ("bob", "flat", 4),
            ("loner", "nowhere", 1),
            ("nobody", "island", 3),
            ("nobody", "nowhere", None),
        ),
        "reviews": [
            *[review | {"review_id": "resent"}] * 300,
            review | {"review_id": "same-moment", "stars": 5},
            review | {"review_id": "undated", "reviewed_at": None},
            review | {"review_id": "unrated", "business_id": "island", "stars": None},
            review
            | {
                "review_id": "unknown-ids",
                "user_id": "nobody",
                "business_id": "nowhere",
            },
        ],
        "user_profiles": [
            {"user_id": "bob", "review_count": 9, "fans": 3, "elite": "2019"},
            {"user_id": "bob"},
            {
                "user_id": "ann",
                "fans": -1,
                "useful": -7,
                "elite": "",
                "member_since": "03/04/2011",
            },
            {
                "user_id": "Ann",
                "compliment_hot": 2**40,
                "elite": "none",
                "member_since": "٢٠١١-01",
            },
        ],
        "businesses": [
            {
                "business_id": "island",
                "city": "Replaced",
                "categories": "Food, Food",
                "stars": 1.0,
            },
            {"business_id": "island"},
            {
                "business_id": "Mixed",
                "city": "",
                "categories": "",
                "is_open": 0,
                "attributes": [],
            },
            {
                "business_id": "flat",
                "city": "Montréal ",
                "categories": "Seafood,Bars,  Fast Food, Bars, Bars, ",
                "attributes": [
                    ("NoiseLevel", "VERY_Loud"),
                    ("RestaurantsAttire", "u'formal'"),
                    ("RestaurantsPriceRange2", "1234567890"),
                    ("HasTV", None),
                    (
                        "BusinessParking",
                        "{\"garage\":True , 'lot': None, 'valet': 'True'}",
                    ),
                ],
            },
        ],
        "checkins": [
            {"business_id": "flat", "time_counts": [("Mon-1", 4)]},
            {"business_id": "flat"},
            {
                "business_id": "nowhere",
                "time_counts": [("Mon-1", None), ("Tue-2", 2**33)],
            },
        ],
        "photos": [{"photo_id": "again", "business_id": "mixed"}] * 60,
        "rating_lines": _file_rows(
            "odd ratings.csv",
            *[
                "user_id,business_id,stars\r",
                "",
                " \t\r",
                "ann",
                "ann,",
                ",flat,3",
                "ann,flat",
                "ann,flat,5.01",
            ],
            *[
                "ann,flat,NaN",
                "ann,flat,4e0",
                "ann,flat,+4",
                "ann,flat,4.",
                " ann,flat, 04.50 \r",
                '"a,nn",flat,3',
            ],
            *["ann,flat,1,extra", "ann,flat,3.5", "bob,flat,4"],
        ),
        "pair_lines": [
            *_file_rows(
                "odd=pairs.csv",
                " ann,flat \r",
                "ann, flat,9.0",
                "ann,flat,2,x",
                "ann,flat,2.0",
                "x",
            ),
            *_file_rows("only header.csv", "user_id,business_id", "\tuser_id,b"),
        ],
        "review_lines": [
            *_file_rows("blank.json", "", " \r"),
            *_file_rows(
                "fine.json",
                *[_review_line(stars=stars) for stars in (4, 4, "2.5", "", None)],
                _review_line(),
            ),
            *_file_rows(
                "bad-date.json",
                _review_line(stars=3, reviewed_at="2025-02-30 10:00:00"),
            ),
            *_file_rows(
                "trailing.json", _review_line(stars=1), _review_line(stars=5) + " x"
            ),
            *_file_rows(
                "typed.json", _review_line(stars=True), _review_line(user_id=7)
            ),
        ],
        "metadata_lines": [
            *_feed_rows(
                "user",
                "null",
                "3",
                "[]",
                '[{"user_id": "x"}]',
                "{'user_id': 'x'}",
                '{"user_id": "x"',
                " \t",
            ),
            *_feed_rows(
                "user",
                '{"user_id": "x"} {}',
                '{"user_id": "x"},{"user_id": "y"}',
                '{"user_id": 5}',
                "{}",
            ),
            *_feed_rows(
                "user",
                '{"user_id": "ann", "fans": 1}',
                ' {"fans": "12", "user_id": "\\u0061nn", "cool": 2.0}\r',
            ),
            *_feed_rows(
                "user",
                '{"user_id": "new", "average_stars": "n/a", "useful": [1], "funny": 99999999999999999999}',
            ),
            *_feed_rows(
                "business",
                '{"business_id": "flat", "attributes": {"HasTV": true, "WiFi": null, "BikeParking": "True"}}',
            ),
            *_feed_rows(
                "business",
                '{"business_id": "new", "attributes": "None", "stars": "4.5", "is_open": true}',
            ),
            *_feed_rows("checkin", '{"business_id": "nowhere"}'),
            *_feed_rows(
                "checkin", '{"business_id": "new", "time_counts": {"a": 2, "b": null}}'
            ),
            *_feed_rows(
                "photo", *['{"business_id": "mixed"}'] * 50, '{"business_id": ""}'
            ),
        ],
    }

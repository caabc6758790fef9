"""Idempotency and failure recovery tests for the batch jobs. All raw lines, including malformed ones, are synthetic."""

import pytest
from starcast.jobs.feature_tables import FeatureTables
from starcast.jobs.score_delivery import score_delivery
from starcast.sources import commits
from starcast.sources.commits import CommitLog
from tests.brute_force import ReferenceModel, generate_rating_log
from tests.support import assert_same_rows, numbered, table


def raw(spark, *lines):
    return table(spark, "line_no long, raw_line string", enumerate(lines))


def inject_commit_failure(monkeypatch, predicate):
    """Fail the job once, just before it writes a commit marker whose path matches ``predicate``."""
    original_write_text = commits.write_text

    def write_or_fail(spark, path, text):
        if path.endswith(commits.COMMIT_MARKER) and predicate(path):
            monkeypatch.undo()
            raise InterruptedError
        original_write_text(spark, path, text)

    monkeypatch.setattr(commits, "write_text", write_or_fail)
    return pytest.raises(InterruptedError)


def review_line(stars):
    return f'{{"user_id": "u", "business_id": "b", "stars": {stars}}}'


def test_photos_are_counted_exactly_once_across_failure_and_rerun(
    spark, tmp_path, monkeypatch
):
    def run_merge():
        photo_lines_df = raw(spark, '{"business_id": "b"}', '{"business_id": "b"}')
        return FeatureTables(spark, str(tmp_path)).merge_activity(
            raw(spark, '{"business_id": "c"}'), photo_lines_df
        )

    checkins_df = numbered(
        spark, "checkins", [("b", {"Fri-19": 7}), ("c", {"Fri-19": 1})]
    )
    FeatureTables(spark, str(tmp_path)).load_activity(
        checkins_df, table(spark, "business_id string", [("b",)])
    )
    with inject_commit_failure(monkeypatch, lambda path: True):
        run_merge()
    assert_same_rows(
        FeatureTables(spark, str(tmp_path)).activity.read(), [("b", 7, 1), ("c", 1, 0)]
    )
    for _ in range(2):
        assert_same_rows(run_merge(), [("b", 7, 3, True), ("c", 0, 0, True)])


def test_feature_store_keeps_initial_vocabulary_after_merge(spark, tmp_path):
    feature_tables = FeatureTables(spark, str(tmp_path))
    feature_tables.load_users(
        numbered(spark, "user_profiles", [{"user_id": "u", "average_stars": 2.0}])
    )
    feature_tables.load_businesses(
        numbered(
            spark, "businesses", [{"business_id": "b", "city": "Oslo", "stars": 1.0}]
        )
    )
    feature_tables.load_activity(
        numbered(spark, "checkins", []), table(spark, "business_id string", [])
    )
    feature_tables.merge_businesses(
        raw(spark, *['{"business_id": "b", "city": "Lima"}'] * 3)
    )

    store = FeatureTables(spark, str(tmp_path)).feature_store()
    (row,) = store.attach(
        table(spark, "user_id string, business_id string", [("u", "b")])
    ).collect()
    assert (
        store.vocabulary.cities,
        row.city_flags,
        row.category_flags,
        row.cross_stars,
    ) == (["Oslo"], [0], [], 7)


def test_score_delivery_resumes_from_uncommitted_files(spark, tmp_path, monkeypatch):
    ratings = generate_rating_log(10)
    rating_lines_df = numbered(
        spark, "rating_lines", [("new.csv", "u1,b1,1"), ("new.csv", "u1,,1")]
    )
    pair_lines_df = numbered(
        spark,
        "pair_lines",
        [("a.csv", "u1,b2"), ("b.csv", "u2,b1"), ("c d.csv", "user_id")],
    )

    def run_job():
        return score_delivery(
            numbered(spark, "ratings", ratings),
            rating_lines_df,
            pair_lines_df,
            str(tmp_path),
            1,
        )

    with inject_commit_failure(monkeypatch, lambda path: "/000002-" in path):
        run_job()
    reference = ReferenceModel([*ratings, ("u1", "b1", 1.0)])
    expected = [(1, "a.csv", "u1", "b2"), (2, "b.csv", "u2", "b1")]
    for _ in range(2):
        assert_same_rows(
            run_job(), [(*row, *reference.score(*row[2:])) for row in expected]
        )

    committed_dirs = [marker.parent for marker in tmp_path.glob("scored/*/_COMMITTED")]
    files = CommitLog(spark, str(tmp_path / "scored")).read_all("files").collect()
    file_name_by_partition = {
        f"file_id={file.file_id}": file.file_name for file in files
    }
    part_files = [
        part for path in committed_dirs for part in path.glob("*/*/part-*.csv")
    ]
    outputs = sorted(
        (file_name_by_partition[part.parent.name], part.read_text())
        for part in part_files
    )
    assert [(name, text.count("\n")) for name, text in outputs] == [
        ("a.csv", 2),
        ("b.csv", 2),
        ("c d.csv", 1),
    ]
    assert all(
        text.startswith("user_id,business_id,prediction\n") for _, text in outputs
    )
    quarantined_df = CommitLog(spark, str(tmp_path / "quarantine")).read_all("lines")
    assert_same_rows(
        quarantined_df.select("raw_line", "reason"),
        [("u1,,1", "bad_ids"), ("user_id", "header")],
    )

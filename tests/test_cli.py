"""End-to-end CLI tests, from raw input files to written output. Malformed lines are synthetic."""

import csv
import json

import pytest

from starcast.cli import main
from tests.brute_force import ReferenceModel
from tests.support import read_rating_tuples


def run(*arguments):
    main([str(argument) for argument in arguments])


def read_predictions(output_dir):
    part_files = sorted(output_dir.glob("*.csv"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    return [(row["user_id"], row["business_id"]) for row in rows], [
        float(row["prediction"]) for row in rows
    ]


@pytest.fixture(scope="module")
def pairs(odd_dir):
    return [row[:2] for row in read_rating_tuples(odd_dir, "test_pairs")]


@pytest.fixture(scope="module")
def cf_scores(odd_dir, pairs):
    reference = ReferenceModel(read_rating_tuples(odd_dir, "ratings"))
    return [reference.score(*pair)[1] for pair in pairs]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "blend data test",
        "blend data test out more",
        "query unknown in out",
        "query top_cities in out --store x",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert "usage:" in capsys.readouterr().err


def test_query_command_runs_named_query(spark, odd_dir, tmp_path):
    run("query", "top_categories", odd_dir, tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15

"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def numbered(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with the schema of input table ``table_name``, assigning ``line_no`` from 1."""
    numbered_rows = [
        {"line_no": n, **row} if isinstance(row, dict) else (n, *row)
        for n, row in enumerate(rows, 1)
    ]
    return table(spark, to_ddl(TABLE_SCHEMAS[table_name]), numbered_rows)


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, sorted by ``line_no`` if that column exists."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )
    return sorted(rows, key=lambda row: row.get("line_no", 0))


def read_rating_tuples(data_dir: str, table_name: str) -> list[tuple]:
    return [
        (row["user_id"], row["business_id"], row["stars"])
        for row in records(data_dir, table_name)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def collect_with_shuffle_count(df: DataFrame) -> tuple[list, int]:
    """Return the rows of ``df`` and the total number of shuffle records written by its plan."""
    return _collect_with_shuffle_metric(df, "shuffleRecordsWritten")


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total compressed shuffle bytes written by its plan."""
    return _collect_with_shuffle_metric(df, "shuffleBytesWritten")[1]


def _collect_with_shuffle_metric(df: DataFrame, metric: str) -> tuple[list, int]:
    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    return df.collect(), sum_metric(df._jdf.queryExecution().executedPlan())


def rms(errors: Iterable[float]) -> float:
    squared_errors = [error**2 for error in errors]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def _is_number(value: object) -> bool:
    return isinstance(value, int | float)


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not _is_number(value)], [
        round(v, 6) for v in row if _is_number(v)
    ]


def _values_match(a: object, b: object) -> bool:
    if _is_number(a) and _is_number(b) and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b

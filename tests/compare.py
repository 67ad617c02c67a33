"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrameReader

from tests.shops import TABLE_SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir, sql):
    """Run a DuckDB query on a data directory and return its rows and (column, Spark type) pairs."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return result.fetchall(), list(zip(result.columns, spark_types, strict=True))


def sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[0]


def rows_of(df):
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row):
    return repr(
        [round(value, 5) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _same_value(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for row, expected_row in pairs:
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    expected_rows, expected_dtypes = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(rows_of(df), expected_rows)


def assert_same_table(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert_same_rows(rows_of(actual), rows_of(expected))


@contextmanager
def track_bucket_reads():
    """Record which buckets of each versioned table are read inside the ``with`` block."""
    buckets_by_table = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        for path in map(Path, paths):
            if path.name.startswith("_bucket="):
                buckets_by_table[path.parents[1]].add(path.name)
        return original_parquet(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", parquet_spy):
        yield buckets_by_table

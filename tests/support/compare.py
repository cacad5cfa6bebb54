"""Helpers for exact result comparison, ignoring row order."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ovenbird.schemas import TABLES


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = conn.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that the DataFrame contains exactly the expected rows. Extra keys in dict rows are ignored."""
    expected_counts = Counter(
        tuple(row.get(name) for name in df.columns) if isinstance(row, dict) else row
        for row in expected
    )
    actual_counts = Counter(map(tuple, df.collect()))
    missing, unexpected = (
        sorted(rows, key=repr)[:5]
        for rows in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    assert not (
        missing or unexpected
    ), f"{df.columns}\nmissing: {missing}\nsurplus: {unexpected}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)

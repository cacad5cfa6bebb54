"""Apply accepted changes to a target table.

Changes are aggregated to one row per key before the join, so frequently updated keys do not cause skew.
When changes to a key conflict, the one with the highest ``seq`` wins.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ovenbird.operators.joins import skew_safe_join, join_with_match_flag
from ovenbird.operators.running import running_by_seq, total


class ChangeResult(NamedTuple):
    """The validation result for each request, and the updated table."""

    verdicts: DataFrame
    table: DataFrame


class InsertResult(NamedTuple):
    """The validation result for each request, and the rows to append to the table."""

    verdicts: DataFrame
    rows: DataFrame


def get_max_id(table: DataFrame, column: str = "id") -> Column:
    """Return the table's maximum ID, or 0 if there is none, as a scalar subquery."""
    return table.agg(zeroifnull(F.max(column))).scalar()


def with_new_ids(
    rows: DataFrame,
    table: DataFrame,
    then_by: Sequence[str] = (),
    condition: Column | bool = True,
) -> DataFrame:
    """Assign a sequential ``id`` to rows matching ``condition``, in arrival order, after the table's maximum ID."""
    numbered = running_by_seq(
        rows, [], then_by, _place=total(lit(condition).cast("int"))
    )
    return numbered.withColumn(
        "id", when(lit(condition), get_max_id(table) + col("_place"))
    ).drop("_place")


def apply_latest_updates(
    table: DataFrame,
    changes: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` with the latest change for each key.

    Adds ``last_seq``, the ``seq`` of the applied change or null, and ``changes``, the number of changes for the key.
    """
    latest = changes.groupBy(key).agg(
        max_by(struct(*columns), "seq").alias("_new"),
        F.max("seq").alias("last_seq"),
        count("*").alias("changes"),
    )
    update_exprs = {
        column: expr(f"IF(last_seq IS NULL, {column}, _new.{column})")
        for column in columns
    }
    return (
        skew_safe_join(table, latest, key)
        .withColumns({**update_exprs, "changes": zeroifnull("changes")})
        .drop("_new")
    )


def set_status(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Overwrite ``estado`` with the latest change for each key. All status transitions are allowed."""
    return apply_latest_updates(table, changes, key, ["estado"])


def patch_rows(
    table: DataFrame,
    patches: DataFrame,
    key: str,
    columns: Sequence[str],
    write_seq_column: str | None = None,
) -> DataFrame:
    """Apply partial updates from the ``patch`` map, with last-write-wins semantics per column.

    An explicit null clears a column. If given, ``write_seq_column`` names the table column holding the ``seq`` of the
    last full-row write, and earlier patches to that row are ignored. Adds ``last_seq``, the ``seq`` of the key's
    latest patch that sets any of ``columns``, or null.
    """
    seq_condition = f"> {write_seq_column}" if write_seq_column else "IS NOT NULL"
    last_writes = [
        expr(
            f"max(IF(map_contains_key(patch, '{column}'), struct(seq, patch['{column}'] AS value), NULL))"
        )
        for column in columns
    ]
    latest = patches.groupBy(key).agg(array(*last_writes).alias("_writes"))
    update_exprs = {
        column: expr(
            f"IF(_writes[{index}].seq {seq_condition}, _writes[{index}].value, {column})"
        )
        for index, column in enumerate(columns)
    }
    return (
        skew_safe_join(table, latest, key)
        .withColumns({**update_exprs, "last_seq": array_max("_writes.seq")})
        .drop("_writes")
    )


def increment_columns(
    table: DataFrame, increments: DataFrame, key: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Increment each target column in ``column_mapping`` by the per-key sum of its source column in ``increments``.

    Adds ``receipts``, the number of increments for the key.
    """
    sums = struct(
        *(
            F.sum(source_column).alias(column)
            for column, source_column in column_mapping.items()
        )
    )
    totals = increments.groupBy(key).agg(
        sums.alias("_added"), count("*").alias("receipts")
    )
    update_exprs = {
        column: col(column) + zeroifnull(f"_added.{column}")
        for column in column_mapping
    }
    return (
        skew_safe_join(table, totals, key)
        .withColumns({**update_exprs, "receipts": zeroifnull("receipts")})
        .drop("_added")
    )


def soft_delete(table: DataFrame, ids: DataFrame, active_column: str) -> DataFrame:
    """Set ``active_column`` to false for rows whose ``id`` appears in ``ids``."""
    flagged = join_with_match_flag(table, ids.select("id").distinct(), "id", "_retired")
    return flagged.withColumn(
        active_column, col(active_column) & ~col("_retired")
    ).drop("_retired")


def delete_rows(
    table: DataFrame, keys: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the table without the rows whose key appears in ``keys``."""
    return skew_safe_join(table, keys.select(key).distinct(), key, "left_anti")

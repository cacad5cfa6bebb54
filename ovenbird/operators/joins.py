"""Skew-safe joins and union helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both inputs come directly from the join's own shuffle. A DataFrame
    just aggregated on the join key skips that shuffle, which leaves a hot key of ``left`` in a single task.
    Null-safe equality requires a different partitioning, which forces the shuffle. Null keys still never match.
    """
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    aliased_right = right.withColumnsRenamed(aliases).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in aliases.values())
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> {name}" for key, name in aliases.items())
    )
    return left.join(aliased_right, join_condition, how).drop(*aliases.values())


def join_with_match_flag(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], flag_col: str = "found"
) -> DataFrame:
    """Left join ``left`` to ``right``, adding a boolean ``flag_col`` that indicates whether each row matched."""
    return skew_safe_join(left, right.withColumn(flag_col, lit(True)), on).withColumn(
        flag_col, isnotnull(flag_col)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Repartitioning and hot key detection for grouping by high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit

ROWS_PER_TASK = 500_000

# A key is hot if its row count exceeds this fraction of ROWS_PER_TASK.
HOT_KEY_FRACTION = 0.1

# Size of the sketch used to detect hot keys. Its count error is at most about 1/4,000 of the total row count.
MAX_TRACKED_KEYS = 10_000


def spread(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into partitions of about ``ROWS_PER_TASK`` rows, ahead of an aggregation or window.

    By default, Spark partially aggregates each input split in memory, which gains little on high-cardinality keys. It
    then sizes tasks by compressed bytes, far less than their hash tables and sorts need. Here the number of tasks
    scales with the input instead of their size. Pass an upper bound as ``row_count`` to avoid counting the rows.
    """
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def get_count_and_hot_keys(df: DataFrame, key: Column) -> tuple[int, list]:
    """Return the row count and the hot values of ``key``, computed in a single pass.

    The hot keys are estimated with a fixed-size sketch, so they may guide the query plan but must not affect results.
    """
    top_keys = call_function(
        "approx_top_k", key, lit(MAX_TRACKED_KEYS), lit(MAX_TRACKED_KEYS)
    )
    hot_keys = F.filter(
        top_keys, lambda entry: entry["count"] > HOT_KEY_FRACTION * ROWS_PER_TASK
    )
    return tuple(df.agg(count("*"), hot_keys["item"]).first())

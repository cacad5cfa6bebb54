"""Skew-safe running totals, minimums, maximums and row numbers.

A standard window sorts each group in a single task. This module splits the ordered rows into blocks, applies
a window within each block, and combines the result with the partial aggregates of all preceding blocks.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)

from ovenbird.sources.scratch import materialize

# Target rows per block when splitting on quantiles of ``seq`` (arrival order). The block count is capped at
# ``_QUANTILES``, so each key has few partial aggregates no matter how sparse the sequence numbers are.
ARRIVAL_BLOCK_ROWS = 1 << 18
_QUANTILES = 4096

_BLOCK = "_block"


class Measure(NamedTuple):
    """An input value, its aggregate function, and a function that merges two nullable partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Measure":
        """Return a copy of this measure whose window frame excludes the current row."""
        return self._replace(last_row=-1)


def total(value: Column | str) -> Measure:
    """Define a running sum, which is 0 before the first value."""
    return Measure(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column | str) -> Measure:
    """Define a running minimum that ignores nulls."""
    return Measure(value, F.min, least)


def running_max(value: Column | str) -> Measure:
    """Define a running maximum that ignores nulls."""
    return Measure(value, F.max, greatest)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add each measure as a running aggregate per key, up to and including the current row.

    Keys must be non-null and ``order_by`` must have no ties. Blocks are Spark range partitions, materialized
    once so that the partial aggregates and the rows use the same boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(_BLOCK, spark_partition_id())
    )
    block_id = col(_BLOCK) if len(partitioned_df.inputFiles()) > 1 else lit(0)
    return _accumulate(
        partitioned_df.withColumn(_BLOCK, block_id), keys, order_by, measures
    )


def seq_block_id(df: DataFrame) -> Column:
    """Return an expression that maps ``seq`` to a block id, splitting ``df`` into blocks of roughly equal size."""
    probabilities = ",".join(str(i / _QUANTILES) for i in range(_QUANTILES))
    quantiles_expr = expr(
        f"percentile_approx(seq, CAST(split('{probabilities}', ',') AS ARRAY<DOUBLE>), {4 * _QUANTILES})"
    )
    row_count, quantiles = df.agg(
        count("seq"), quantiles_expr.alias("quantiles")
    ).first()
    num_blocks = min(math.ceil(row_count / ARRIVAL_BLOCK_ROWS), _QUANTILES)
    boundaries = sorted(
        {
            quantiles[_QUANTILES * block_id // num_blocks]
            for block_id in range(1, num_blocks)
        }
    )
    if not boundaries:
        return lit(0)
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )

    def binary_search_step(block_id: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, block_id + stride - 1) <= col("seq"), block_id + stride
        ).otherwise(block_id)

    return F.aggregate(lit(strides), lit(0), binary_search_step)


def running_by_seq(
    df: DataFrame,
    keys: Sequence[str],
    then_by: Sequence[Column | str] = (),
    block_id: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Like :func:`running`, in ``seq`` order and without materializing. Similar inputs can share :func:`seq_block_id`."""
    df_with_blocks = df.withColumn(
        _BLOCK, seq_block_id(df) if block_id is None else block_id
    )
    return _accumulate(df_with_blocks, keys, ["seq", *then_by], measures)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, Measure],
) -> DataFrame:
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    partial_aggs = []
    prefix_aggs = []
    result_columns = {}
    for name, (value, aggregate, combine, last_row) in measures.items():
        running_window = block_window.rowsBetween(Window.unboundedPreceding, last_row)
        partial_aggs.append(aggregate(value).alias(name))
        prefix_aggs.append(aggregate(name).over(preceding_blocks_window).alias(name))
        result_columns[name] = combine(
            col(f"_carried.{name}"), aggregate(value).over(running_window)
        )
    block_prefixes = (
        df.groupBy(*keys, _BLOCK)
        .agg(*partial_aggs)
        .select(*keys, _BLOCK, struct(*prefix_aggs).alias("_carried"))
    )
    # The first block has no prefix. When it is known to be the only block, Catalyst prunes the partial aggregates.
    joined_df = df.join(block_prefixes.filter(col(_BLOCK) > 0), [*keys, _BLOCK], "left")
    return joined_df.withColumns(result_columns).drop(_BLOCK, "_carried")

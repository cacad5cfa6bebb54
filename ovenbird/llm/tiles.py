"""Pairwise row comparison within buckets, with bounded task size and without materialising the pairs.

Skewed buckets are hash-partitioned into tiles, and each tile pair gets its own shuffle key (the ``meeting`` column).
Every pair of rows therefore belongs to exactly one tile pair, which holds at most about two tiles' worth of rows.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from ovenbird.operators.components import connected_components
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.walks import map_batches
from ovenbird.sources.scratch import materialize

_EDGE_SCHEMA = "node long, root long"


class TilePairBatch(NamedTuple):
    """A batch of complete, contiguous tile pairs, delimited by the offsets in ``bounds``.

    The comparison candidates for row ``i`` run from ``first_partner[i]`` to the end of its tile pair.
    """

    rows: pa.RecordBatch
    bounds: np.ndarray
    first_partner: np.ndarray


type Comparison = Callable[[TilePairBatch], Iterator[Sequence]]


def compare_in_buckets(
    df: DataFrame, tile_rows: int, compare: Comparison, schema: str
) -> DataFrame:
    """Apply ``compare`` to all tile pairs in each bucket. ``node`` must be unique within each ``bucket``."""
    tiled_df = _with_tile_counts(df, _find_skewed_buckets(df, tile_rows)).withColumn(
        "tile", _assign_tile(col("tiles"))
    )
    return _compare_tile_pairs(
        tiled_df, df.columns, _explode_tile_range(col("tiles")), compare, schema
    )


def connect_in_buckets(
    df: DataFrame, tile_rows: int, find_edges: Comparison
) -> DataFrame:
    """Return the :func:`connected_components` of the edges that ``find_edges`` would yield over all tile pairs.

    Each skewed bucket is first tiled with two hash salts so that its tiles overlap, and edges are found within each
    tile. This takes linear time and connects nearly all of a large near-duplicate group. Edges within a component are
    redundant, so rows in the bucket's largest component (the inner tiles) are then compared only with the remaining
    rows (the outer tiles), and not with each other.
    """
    skewed_df = _find_skewed_buckets(df, tile_rows)
    num_tiles = col("tiles")
    tile_ids = array_compact(
        array(
            _assign_tile(num_tiles),
            when(num_tiles > 1, num_tiles + _assign_tile(num_tiles, deal=1)),
        )
    )
    overlapping_df = _with_tile_counts(df, skewed_df).withColumn(
        "tile", explode(tile_ids)
    )
    components_df = connected_components(
        _compare_tile_pairs(
            overlapping_df, df.columns, col("tile"), find_edges, _EDGE_SCHEMA
        )
    )
    if skewed_df.isEmpty():
        return components_df

    labelled_df = skew_safe_join(df, skewed_df, "bucket", "left_semi").join(
        components_df, "node", "left"
    )
    labelled_df = materialize(labelled_df.withColumn("root", coalesce("root", "node")))
    component_sizes_df = labelled_df.groupBy("bucket", "root").count()
    bucket_stats_df = component_sizes_df.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        ceil(F.max("count") / tile_rows).alias("inner_tiles"),
        ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outer_tiles"),
    )
    num_inner = col("inner_tiles")
    num_outer = col("outer_tiles")
    in_largest = col("root") == col("largest")
    tiled_df = skew_safe_join(
        labelled_df, bucket_stats_df.filter(num_outer > 0), "bucket", "inner"
    ).withColumns(
        {
            "tiles": num_outer + num_inner,
            "tile": when(in_largest, num_outer + _assign_tile(num_inner)).otherwise(
                _assign_tile(num_outer)
            ),
        }
    )
    paired_tiles = _explode_tile_range(
        when(in_largest, num_outer).otherwise(num_outer + num_inner)
    )
    return connected_components(
        components_df.union(
            _compare_tile_pairs(
                tiled_df, df.columns, paired_tiles, find_edges, _EDGE_SCHEMA
            )
        )
    )


def _find_skewed_buckets(df: DataFrame, tile_rows: int) -> DataFrame:
    tile_counts_df = df.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    return materialize(tile_counts_df.filter("tiles > 1"))


def _with_tile_counts(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    return skew_safe_join(df, skewed_df, "bucket").fillna(1, ["tiles"])


def _assign_tile(num_tiles: Column, deal: int = 0) -> Column:
    return pmod(xxhash64("bucket", "node", lit(deal)), num_tiles)


def _explode_tile_range(num_tiles: Column) -> Column:
    return explode(sequence(lit(0), num_tiles - 1))


def _compare_tile_pairs(
    tiled_df: DataFrame,
    columns: list[str],
    paired_tiles: Column,
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Pair each row's ``tile`` with each of ``paired_tiles``, repartition by tile pair and apply ``compare``."""
    tile, other_tile = col("tile"), col("other")
    paired_df = tiled_df.withColumn("other", paired_tiles).select(
        *columns,
        (least(tile, other_tile) * col("tiles") + greatest(tile, other_tile)).alias(
            "meeting"
        ),
        signum(tile - other_tile).cast("byte").alias("side"),
    )
    sorted_df = paired_df.repartition("bucket", "meeting").sortWithinPartitions(
        "bucket", "meeting", "side", "node"
    )

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _rebatch_by_tile_pair(batches):
            yield from compare(_build_tile_pair_batch(batch))

    return map_batches(sorted_df, compare_partition, schema)


def _find_tile_pair_offsets(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = (
        pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("bucket", "meeting")
    )
    return np.flatnonzero(
        np.append(True, pc.or_(*key_changes).to_numpy(zero_copy_only=False))
    )


def _rebatch_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if last_offset := _find_tile_pair_offsets(combined)[-1]:
            yield combined[:last_offset]
        pending = [combined[last_offset:]]
    yield from pending


def _build_tile_pair_batch(batch: pa.RecordBatch) -> TilePairBatch:
    """Compute the tile pair offsets and each row's first comparison candidate.

    Within a single tile, each row is compared with the rows after it. Across two tiles, each row of the lower-numbered
    tile is compared with every row of the higher-numbered tile.
    """
    offsets = np.append(_find_tile_pair_offsets(batch), len(batch))
    side = batch["side"].to_numpy()
    sizes = np.diff(offsets)
    end_offsets = np.repeat(offsets[1:], sizes)
    higher_tile_sizes = np.repeat(
        np.add.reduceat(side > 0, offsets[:-1], dtype=np.int64), sizes
    )
    first_candidate = np.select(
        [side == 0, side < 0],
        [np.arange(len(batch)) + 1, end_offsets - higher_tile_sizes],
        end_offsets,
    )
    return TilePairBatch(batch, offsets, first_candidate)

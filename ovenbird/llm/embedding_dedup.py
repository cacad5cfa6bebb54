"""Near-duplicate detection for embeddings using locality-sensitive hashing (LSH) with collision counting.

Two unit vectors *collide* in a random projection if one lies in a window centred on the other (query-aware hashing,
Huang et al., 2015). Similar pairs collide in most projections and others in few. Cosine similarity is computed only
for candidate pairs, those that reach a minimum collision count derived from the target recall.

A window covers a fixed fraction of the sorted rows, so counting over a whole table would be quadratic. The vectors
are therefore partitioned into cells by random hyperplanes, in several independent hash tables (*layouts*), and sorted
per cell. The target recall also sets the number of layouts. A pair counts only in the first where it shares a cell.

Only a vector's *sketch*, one byte per projection regardless of dimensionality, is shuffled to every layout. The full
vector is shuffled only to the cells where it is part of a candidate pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    isnotnull,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from ovenbird.llm.batches import get_data_buffer, to_binary_array, slice_batches
from ovenbird.llm.tiles import TilePairBatch, compare_in_buckets
from ovenbird.operators.components import connected_components, union_components
from ovenbird.operators.joins import skew_safe_join, union_by_name
from ovenbird.operators.walks import map_batches
from ovenbird.sources.scratch import materialize

CELL_ROWS = 1024
TILE_ROWS = 2048
NUM_PROJECTIONS = 32

# Layouts searched per materialised pass, capped so that no single shuffle grows faster than the table.
LAYOUTS_PER_PASS = 8

# Window half-width, in standard deviations of the projected distance of a pair exactly at the threshold.
_WINDOW_WIDTH_FACTOR = 1.5
_QUERY_BATCH_SIZE = 128

# A projection of a unit vector is standard normal, so at this scale a signed byte covers +/-4 standard deviations.
_QUANTIZATION_SCALE = 32


class LshParams(NamedTuple):
    """LSH parameters that control how vectors are partitioned into cells and which pairs in a cell are verified."""

    threshold: float
    cell_bits: int
    layouts: int
    half_window: int
    min_collisions: int
    seed: int


def calibrate_lsh(
    num_vectors: int, threshold: float, recall: float, seed: int = 0
) -> LshParams:
    """Choose parameters that find a pair at ``threshold`` with probability at least ``recall`` (higher if closer).

    The false negative budget is split evenly between cell assignment and collision counting. The window is rounded up
    to whole quantisation steps, so storing projections as bytes loses no collisions.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    miss_budget = (1 - recall) / 2
    cell_bits = math.ceil(math.log2(max(num_vectors / CELL_ROWS, 2)))
    p_same_cell = (1 - math.acos(threshold) / math.pi) ** cell_bits
    p_collision = math.erf(_WINDOW_WIDTH_FACTOR / math.sqrt(2))
    collision_pmf = [
        math.comb(NUM_PROJECTIONS, n)
        * p_collision**n
        * (1 - p_collision) ** (NUM_PROJECTIONS - n)
        for n in range(NUM_PROJECTIONS)
    ]
    return LshParams(
        threshold=threshold,
        cell_bits=cell_bits,
        layouts=math.ceil(math.log(miss_budget) / math.log(1 - p_same_cell)),
        half_window=math.ceil(
            _QUANTIZATION_SCALE * _WINDOW_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold)
        ),
        min_collisions=int(
            np.searchsorted(np.cumsum(collision_pmf), miss_budget, "right")
        ),
        seed=seed,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.995, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    lowest id in the connected component, and that row is kept. Identical vectors, including duplicate rows, are
    searched once and always linked. An ``embedding`` that is null, empty, all zeros, or has a null or non-finite element
    is never linked, nor are vectors of different dimensions linked to each other. Rows with a null id are dropped.
    """
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    vectors_df = embeddings.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    hashed_df = vectors_df.withColumn("digest", _hash_embedding())
    settings = calibrate_lsh(embeddings.count(), threshold, recall, seed)
    schema = (
        "vec_id long, digest binary, dimensions int, sketch binary, cells array<long>"
    )
    sketches_df = materialize(
        map_batches(hashed_df, partial(_compute_sketches, settings), schema)
    )
    first_aggs = (first(name).alias(name) for name in ("dimensions", "sketch", "cells"))
    distinct_df = materialize(
        sketches_df.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), *first_aggs)
    )
    edges_df = materialize(
        _verify_candidates(
            distinct_df.join(_find_candidates(distinct_df, settings), "node"),
            vectors_df,
            settings,
        )
    )
    components_df = (
        distinct_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .filter("n_links > 0")
        .join(connected_components(edges_df.select("node", "other")), "node", "left")
        .selectExpr("digest", "n_links", "coalesce(root, node) AS root")
    )
    return (
        skew_safe_join(sketches_df, components_df, "digest")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _hash_embedding() -> Column:
    return unhex(sha2(col("embedding").cast("string"), 256))


def _assign_buckets(df: DataFrame, layouts: Column, *columns: str) -> DataFrame:
    """Explode to one row per layout, with a ``bucket`` key identifying the row's cell in that layout."""
    bucket = concat_ws("/", "dimensions", "layout", get("cells", col("layout"))).alias(
        "bucket"
    )
    return df.withColumn("layout", explode(layouts)).select(
        bucket, "layout", "node", "sketch", *columns
    )


def _find_candidates(distinct_df: DataFrame, settings: LshParams) -> DataFrame:
    """Return each ``node`` that is part of a candidate pair, with the ``layouts`` in which it must be verified.

    The same component of candidates (``circle``) usually appears in several layouts. Only the first can add new pairs.
    """
    schema = "node long, circle binary, layout int"
    pass_dfs = []
    for layouts in batched(range(settings.layouts), LAYOUTS_PER_PASS):
        bucketed_df = _assign_buckets(distinct_df, lit(list(layouts)))
        pass_dfs.append(
            materialize(
                compare_in_buckets(
                    bucketed_df,
                    TILE_ROWS,
                    partial(_hash_candidate_components, settings),
                    schema,
                )
            )
        )
    first_layouts_df = (
        union_by_name(*pass_dfs)
        .groupBy("node", "circle")
        .agg(F.min("layout").alias("layout"))
    )
    return first_layouts_df.groupBy("node").agg(collect_set("layout").alias("layouts"))


def _verify_candidates(
    candidates_df: DataFrame, vectors_df: DataFrame, settings: LshParams
) -> DataFrame:
    """Return each linked ``node`` per tile pair, with its ``links`` count and an ``other`` node in its component."""
    joined_df = skew_safe_join(
        vectors_df.withColumnRenamed("vec_id", "node"),
        materialize(candidates_df),
        "node",
        "inner",
    )
    joined_df = materialize(
        joined_df.filter(col("digest") == _hash_embedding()).dropDuplicates(["digest"])
    )
    bucketed_df = _assign_buckets(
        joined_df, col("layouts"), "embedding", "copies", "cells"
    )
    return compare_in_buckets(
        bucketed_df,
        TILE_ROWS,
        partial(_link_similar_vectors, settings),
        "node long, links long, other long",
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled by powers of two so that squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _project(vectors: np.ndarray, num_projections: int, *seed: int) -> np.ndarray:
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_projections)
    )


def _compute_sketches(
    settings: LshParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    bit_values = 1 << np.arange(settings.cell_bits)
    for batch in slice_batches(batches, "embedding"):
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0)
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            base_columns = rows["vec_id"], rows["digest"], pa.repeat(length, len(rows))
            if not length.as_py():
                yield *base_columns, pa.nulls(len(rows), pa.binary()), pa.nulls(
                    len(rows), pa.list_(pa.int64())
                )
                continue
            vectors, offsets = _to_scaled_matrix(rows["embedding"]), np.arange(
                len(rows) + 1
            )
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            quantized = np.floor(
                _QUANTIZATION_SCALE
                * _project(vectors, NUM_PROJECTIONS, settings.seed, 0)
            )
            sketches = to_binary_array(
                quantized.clip(-128, 127).astype(np.int8).ravel(),
                offsets * NUM_PROJECTIONS,
            )
            sign_bits = (
                _project(vectors, settings.cell_bits, settings.seed, 1 + n) > 0
                for n in range(settings.layouts)
            )
            cells = np.column_stack([bits @ bit_values for bits in sign_bits])
            yield *base_columns, sketches, pa.ListArray.from_arrays(
                offsets * settings.layouts, cells.ravel()
            )


def _hash_candidate_components(
    settings: LshParams, meetings: TilePairBatch
) -> Iterator[tuple]:
    """Yield each candidate node with a hash of its connected component of candidates within the tile pair."""
    for rows, first_partner in _iter_tile_pairs(meetings):
        labels = np.arange(len(rows))
        for block in _find_frequent_collisions(rows["sketch"], first_partner, settings):
            labels = _merge_components(labels, *block)
        nodes, roots = rows["node"].to_numpy(), np.flatnonzero(np.bincount(labels) > 1)
        component_hashes = {
            root: xxh3_128_digest(np.sort(nodes[labels == root]).tobytes())
            for root in roots
        }
        if len(members := np.flatnonzero(np.isin(labels, roots))):
            yield nodes[members], [
                component_hashes[root] for root in labels[members]
            ], rows["layout"].take(members)


def _link_similar_vectors(
    settings: LshParams, meetings: TilePairBatch
) -> Iterator[tuple]:
    for rows, first_partner in _iter_tile_pairs(meetings):
        vectors = _to_scaled_matrix(rows["embedding"])
        copies = rows["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        earlier_cells = (
            rows["cells"]
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .T[: rows["layout"][0].as_py()]
        )
        labels = np.arange(len(rows))
        link_counts = np.zeros(len(rows), np.int64)
        for left, right, pair_mask in _find_frequent_collisions(
            rows["sketch"], first_partner, settings
        ):
            for cells in earlier_cells:
                pair_mask &= cells[left, None] != cells[right]
            pair_mask &= (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= settings.threshold
            )
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask
            labels = _merge_components(labels, left, right, pair_mask)
        if len(linked := np.flatnonzero(link_counts)):
            yield rows["node"].take(linked), link_counts[linked], rows["node"].take(
                labels[linked]
            )


def _iter_tile_pairs(
    meetings: TilePairBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start, stop in pairwise(meetings.bounds):
        yield meetings.rows[start:stop], meetings.first_partner[start:stop] - start


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    rows, columns = np.nonzero(pair_mask & (labels[left, None] != labels[right]))
    return union_components(labels, left[rows], right[columns])


def _find_frequent_collisions(
    sketches: pa.BinaryArray, first_partner: np.ndarray, settings: LshParams
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query indices, candidate indices and a mask of the pairs that reach ``min_collisions``."""
    num_rows = len(sketches)
    rank_dtype = np.min_scalar_type(num_rows)
    windows = []
    for values in (
        get_data_buffer(sketches)
        .view(np.int8)
        .reshape(num_rows, NUM_PROJECTIONS)
        .T.astype(np.int16)
    ):
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        ranks = np.empty(num_rows, rank_dtype)
        ranks[order] = np.arange(num_rows)
        low = np.searchsorted(
            sorted_values, sorted_values - settings.half_window, "left"
        ).astype(rank_dtype)
        high = np.searchsorted(
            sorted_values, sorted_values + settings.half_window, "right"
        ).astype(rank_dtype)
        windows.append((ranks, low[ranks, None], (high - low)[ranks, None]))
    for start in range(
        0, np.count_nonzero(first_partner < num_rows), _QUERY_BATCH_SIZE
    ):
        queries = slice(start, start + _QUERY_BATCH_SIZE)
        right_start = first_partner[start]
        collisions = np.zeros(
            (len(first_partner[queries]), num_rows - right_start), np.uint8
        )
        for ranks, low, length in windows:
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            collisions += (ranks[right_start:] - low[queries] < length[queries]).view(
                np.uint8
            )
        pair_mask = (collisions >= settings.min_collisions) & (
            np.arange(right_start, num_rows) >= first_partner[queries, None]
        )
        left = np.flatnonzero(pair_mask.any(axis=1))
        right = np.flatnonzero(pair_mask.any(axis=0))
        if len(left):
            yield left + start, right + right_start, pair_mask[left].take(right, axis=1)

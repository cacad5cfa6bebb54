"""Near-duplicate text detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into ``max_distance + k`` blocks, any two within Hamming distance ``max_distance`` match on at
least ``k`` blocks (Manku, Jain and Das Sarma, 2007). Joining on every combination of ``k`` blocks therefore finds all
such pairs. Fingerprints are deduplicated before the join, and each bucket emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from ovenbird.llm.batches import map_documents
from ovenbird.llm.texts import select_texts_with_id, filter_kept_documents
from ovenbird.llm.tiles import TilePairBatch, connect_in_buckets
from ovenbird.operators.components import union_components
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_ROWS = 2048

# Join keys are sized so that at most about this many unrelated fingerprints collide in a bucket by chance.
_MAX_EXPECTED_BUCKET_SIZE = 128
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint`` as a signed long.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, counting duplicates. Text with fewer than ``shingle_size`` words forms a single
    shingle, and text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> tuple[np.ndarray]:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_size)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return (np.frombuffer(fingerprints, np.int64),)

    return map_documents(
        select_texts_with_id(docs), "text", fingerprint_batch, "fingerprint long"
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, shared_blocks: int | None = None
) -> DataFrame:
    """Cluster fingerprints by Hamming distance and return ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the lowest ``doc_id`` in each
    connected component. Increasing ``shared_blocks`` gives smaller buckets at the cost of more join keys per
    fingerprint, and never changes the result. By default it is derived from the number of distinct fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    masks = _build_key_masks(
        max_distance,
        shared_blocks or _choose_shared_block_count(distinct_df.count(), max_distance),
    )
    bucketed_df = distinct_df.withColumn("mask", explode(lit(masks))).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        "node",
        "fingerprint",
    )
    roots_df = connect_in_buckets(
        bucketed_df, TILE_ROWS, partial(_find_spanning_edges, max_distance)
    )
    components_df = distinct_df.join(roots_df, "node", "left")
    return skew_safe_join(
        fingerprints_df,
        components_df.selectExpr("fingerprint", "coalesce(root, node) AS component_id"),
        "fingerprint",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are preserved.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_size), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate group, and drop duplicate rows."""
    groups_df = find_near_duplicate_groups(docs, shingle_size, max_distance)
    return filter_kept_documents(
        docs, groups_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _choose_shared_block_count(num_fingerprints: int, max_distance: int) -> int:
    shared_blocks = 2
    while num_fingerprints > _MAX_EXPECTED_BUCKET_SIZE * 2 ** (
        FINGERPRINT_BITS * shared_blocks / (max_distance + shared_blocks)
    ):
        shared_blocks += 1
    return shared_blocks


def _build_key_masks(max_distance: int, shared_blocks: int) -> np.ndarray:
    """Build one bitmask for each combination of ``shared_blocks`` blocks."""
    num_blocks = max_distance + shared_blocks
    block_masks = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(block_masks, shared_blocks)], np.uint64
    ).view(np.int64)


def _find_spanning_edges(max_distance: int, meetings: TilePairBatch) -> Iterator[tuple]:
    """Yield spanning forest edges for the components formed by rows within Hamming distance ``max_distance``.

    Each vectorised iteration compares every row with its next candidate.
    """
    fingerprints = meetings.rows["fingerprint"].to_numpy().view(np.uint64)
    end_offsets = np.repeat(meetings.bounds[1:], np.diff(meetings.bounds))
    labels = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    right = meetings.first_partner
    while (has_candidate := right < end_offsets[left]).any():
        left = left[has_candidate]
        right = right[has_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        labels = union_components(labels, left[is_match], right[is_match])
        right = right + 1
    nodes = meetings.rows["node"].to_numpy()
    is_non_root = nodes != nodes[labels]
    yield nodes[is_non_root], nodes[labels[is_non_root]]

"""Read and write a corpus as a single stream of token ids ordered by ``doc_id``.

Each task writes the shards for one ``doc_id`` range (see :mod:`ovenbird.llm.pfor`). The ``manifest`` table lists each
shard with its start offset in the stream. It is written last, so a folder without a manifest is incomplete.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    forall,
    isnotnull,
    raise_error,
    when,
)
from tokenizers import Tokenizer

from ovenbird.llm.batches import (
    get_offsets,
    to_binary_array,
    map_slices,
    cache_per_worker,
    iter_slices,
)
from ovenbird.llm.pfor import ShardReader, ShardWriter
from ovenbird.llm.segments import SegmentEncoder, enclose
from ovenbird.llm.task_files import create_output_dir, open_file, publish_file
from ovenbird.llm.texts import select_texts_with_id
from ovenbird.operators.running import running, total
from ovenbird.operators.walks import map_batches
from ovenbird.sources import files
from ovenbird.sources.scratch import materialize

# Roll over to a new shard after this many tokens. Documents are never split across shards.
SHARD_IDS = 1 << 26

_SHARD_SCHEMA = "name string, first_doc_id long, last_doc_id long, n_tokens long"

# A common pre-tokenizer that keeps only words, digits and runs of punctuation or symbols, and its normalisers.
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def tokenize_to_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int | None = None,
    percentile: float = 90,
) -> None:
    """Encode each ``text`` with a Hugging Face tokenizer file, append ``end_id`` and write the ids to a new folder.

    No other special tokens are added, and truncation and padding are disabled. Null or empty text produces only
    ``end_id``. Duplicate rows are preserved, and rows with the same ``doc_id`` are ordered by text.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(_build_segment_encoder, Path(tokenizer_file).read_text("utf-8")),
    )
    eos_ids = [] if end_id is None else [end_id]
    _write_shards(
        select_texts_with_id(docs),
        "text",
        lambda texts: enclose(get_encoder()(texts), after=eos_ids),
        folder,
        percentile,
    )


def write_token_files(
    encoded_df: DataFrame, folder: str, percentile: float = 90
) -> None:
    """Write token ``ids`` (0 to 2**32 - 1) to a new folder, treating null arrays as empty and skipping null ids."""
    ids = array_compact(coalesce(col("ids").cast("array<long>"), array()))
    all_in_range = forall(ids, lambda id_: id_.between(0, 2**32 - 1))
    valid_ids = (
        when(all_in_range, ids)
        .otherwise(raise_error("token ids must be from 0 to 2**32 - 1"))
        .alias("ids")
    )
    ids_df = encoded_df.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), valid_ids
    )
    _write_shards(ids_df, "ids", lambda id_lists: id_lists, folder, percentile)


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` stream offset, ``n_tokens`` and ``packed_ids`` (little-endian uint32).

    Only shards and blocks that overlap the inclusive range ``first_doc_id`` to ``last_doc_id`` are read.
    """
    folder = files.qualify_path(spark, folder)
    overlaps = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    manifest_df = spark.read.parquet(f"{folder}/manifest").filter(overlaps)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['name']}") as file:
                shard = ShardReader(file)
                low, high = shard.doc_ids.searchsorted(
                    first_doc_id
                ), shard.doc_ids.searchsorted(last_doc_id, "right")
                doc_ids, doc_offsets = (
                    shard.doc_ids[low:high],
                    shard.bounds[low : high + 1],
                )
                for span in iter_slices(doc_offsets):
                    offsets = doc_offsets[span.start : span.stop + 1]
                    packed_ids = to_binary_array(
                        shard.ids(offsets[0], offsets[-1]).astype("<u4"),
                        4 * (offsets - offsets[0]),
                    )
                    yield doc_ids[span], entry["start"] + offsets[:-1], np.diff(
                        offsets
                    ), packed_ids

    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "name")
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


def _write_shards(
    df: DataFrame,
    column: str,
    to_token_ids: Callable[[pa.Array], pa.ListArray],
    folder: str,
    percentile: float,
) -> None:
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    folder = create_output_dir(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_index, first_batch in enumerate(batches):
            filename = (
                f"part-{TaskContext.get().partitionId():08d}-{shard_index:05d}.pfor"
            )
            with publish_file(f"{folder}/{filename}") as stream:
                shard = ShardWriter(stream, percentile)
                for batch in chain([first_batch], batches):
                    ids = to_token_ids(batch[column])
                    shard.add(
                        batch["doc_id"].to_numpy(),
                        get_offsets(ids)[1:],
                        ids.flatten().to_numpy(),
                    )
                    if shard.size >= SHARD_IDS:
                        break
                shard.finish()
            yield [filename], first_batch["doc_id"][:1], batch["doc_id"][-1:], [
                shard.size
            ]

    sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", column)
    shards_df = materialize(
        map_slices(sorted_df, column, write_partition, _SHARD_SCHEMA)
    )
    running(shards_df, [], ["name"], start=total("n_tokens").before()).write.parquet(
        f"{folder}/manifest"
    )


def _build_segment_encoder(definition: str) -> SegmentEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    return SegmentEncoder(_build_safe_split_table(json.loads(definition)), encode)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build the byte-pair lookup table of split points that do not affect tokenisation.

    For recognised tokenizer configurations, text can be split before a space or newline, and between an ASCII letter
    and a following full stop or comma. Any other tokenizer receives unsplit texts.
    """

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    safe_splits = np.zeros((256, 256), bool)
    if (
        pre_tokenizers[:1] == [_WORD_PRE_TOKENIZER]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _WORD_NORMALISERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and not any(
            set(token["content"]) & set(" \n.,") or token["normalized"]
            for token in definition["added_tokens"]
        )
    ):
        safe_splits[:, list(b" \n")] = True
        safe_splits[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True
    return safe_splits

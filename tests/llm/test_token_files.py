"""Test that token files round-trip exactly and that their token IDs match the tokenizers library."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ovenbird.llm import batches, jobs, token_files
from ovenbird.llm.pfor import ShardReader, ShardWriter
from ovenbird.llm.segments import get_tokenizer_path
from ovenbird.llm.task_files import publish_file
from tests.llm.support import DOCUMENT_SCHEMA, DOCUMENTS_WITH_IDS, make_df, collect_rows

ENCODED_SCHEMA = "doc_id long, ids array<long>"


def expected_shard_bytes(ids, percentile=90):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, percentile)
    for doc_id, part in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([doc_id]), np.array([len(part)]), part)
    writer.finish()
    return stream.getvalue()


def expected_token_stream(encoded_docs):
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]


def tokenize_documents(docs, tokenizer_name=jobs.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    return expected_token_stream(
        [
            (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
            for doc_id, text in sorted(docs)
        ]
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 300_000])
@pytest.mark.parametrize("percentile", [1, 90, 100])
def test_shard_round_trips_arbitrary_ranges(size, percentile):
    rng = np.random.default_rng(size)
    for ids in (
        np.full(size, 7),
        rng.integers(0, 2**32, size) >> rng.integers(0, 33, size),
    ):
        reader = ShardReader(pa.BufferReader(expected_shard_bytes(ids, percentile)))
        assert reader.doc_ids.tolist() == [0, 1, 2] and reader.bounds[-1] == size
        for start, stop in [(0, size), *np.sort(rng.integers(0, size + 1, (5, 2)))]:
            assert np.array_equal(reader.ids(start, stop), ids[start:stop])


def test_outliers_do_not_increase_block_bit_width():
    ids = 1_000_000 + np.arange(100_000) % 16
    ids[::100] = 2**32 - 1
    assert expected_shard_bytes(ids).size < 0.65 * len(ids) and expected_shard_bytes(
        ids, percentile=100
    ).size > 4 * len(ids)


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(expected_shard_bytes(np.arange(1000))[:-1]))


def test_failed_write_publishes_nothing_and_retry_succeeds(tmp_path):
    target = tmp_path / "with space" / "shard"
    with pytest.raises(InterruptedError), publish_file(f"file:{target}") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not target.exists()
    with publish_file(f"file:{target}") as stream:
        stream.write(b"whole")
    assert target.read_bytes() == b"whole"


def test_full_and_range_reads_across_multiple_shards(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(token_files, "SHARD_IDS", 4000)
    monkeypatch.setattr(batches, "SLICE_SIZE", 500)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rng = random.Random(1)
    encoded_docs = [
        (doc_id, [rng.getrandbits(32) for _ in range(rng.randrange(300))])
        for doc_id in range(-50, 150)
    ]
    token_files.write_token_files(
        make_df(spark, rng.sample(encoded_docs, len(encoded_docs)), ENCODED_SCHEMA),
        f"{tmp_path}/ids",
    )
    assert len(list(tmp_path.glob("ids/*.pfor"))) > 5
    assert collect_rows(
        token_files.read_token_files(spark, f"{tmp_path}/ids")
    ) == expected_token_stream(encoded_docs)

    # Corrupt the last shard to verify pruning: reads of earlier ranges must never open it.
    max(tmp_path.glob("ids/*.pfor")).write_bytes(b"")
    for first_id, last_id in [(-20, 60), (7, 7), (8, 7), (-99, -51)]:
        expected = [
            row
            for row in expected_token_stream(encoded_docs)
            if first_id <= row[0] <= last_id
        ]
        assert (
            collect_rows(
                token_files.read_token_files(
                    spark, f"{tmp_path}/ids", first_id, last_id
                )
            )
            == expected
        )


@pytest.mark.side_by_side
def test_sample_corpus(spark, sample_dir, sample_documents):
    expected = tokenize_documents(
        (doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    assert collect_rows(jobs.export_token_ids(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_text_segmentation_preserves_token_ids(spark, tmp_path, name):
    fragments = [
        *" \n\t.,'aJsΣİ1!≮́̌  \x1c\x85漢",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(3)
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(3000)
    ]
    token_files.tokenize_to_files(
        make_df(spark, docs, DOCUMENT_SCHEMA),
        f"{tmp_path}/ids",
        get_tokenizer_path(name),
        end_id=2,
    )
    assert collect_rows(
        token_files.read_token_files(spark, f"{tmp_path}/ids")
    ) == tokenize_documents(docs, name)


@pytest.mark.side_by_side
def test_edge_case_rows(spark, odd_docs, tmp_path):
    token_files.tokenize_to_files(
        odd_docs, f"{tmp_path}/ids", get_tokenizer_path(jobs.WORD_TOKENIZER), end_id=2
    )
    assert sorted(
        collect_rows(token_files.read_token_files(spark, f"{tmp_path}/ids"))
    ) == tokenize_documents(DOCUMENTS_WITH_IDS)


@pytest.mark.side_by_side
def test_null_arrays_and_ids(spark, tmp_path):
    token_files.write_token_files(
        make_df(spark, [(1, None), (2, [5, None]), (None, [6])], ENCODED_SCHEMA),
        f"{tmp_path}/ids",
    )
    assert collect_rows(
        token_files.read_token_files(spark, f"{tmp_path}/ids")
    ) == expected_token_stream([(1, []), (2, [5])])


@pytest.mark.side_by_side
def test_empty_table_and_existing_output_directory(spark, tmp_path):
    token_files.write_token_files(make_df(spark, [], ENCODED_SCHEMA), f"{tmp_path}/ids")
    assert collect_rows(token_files.read_token_files(spark, f"{tmp_path}/ids")) == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_df(spark, [], ENCODED_SCHEMA), f"{tmp_path}/ids"
        )

"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from ovenbird.llm import batches

MEGABYTE = 1 << 20


@pytest.fixture
def texts(spark):
    """Return 20 MB of synthetic text in a single partition, in an isolated session."""
    return (
        spark.newSession()
        .range(0, 200, 1, 1)
        .selectExpr("id AS doc_id", "repeat('x', 100000) AS text")
    )


def test_arrow_batches_do_not_exceed_slice_size(texts):
    def measure_batch_size(batch):
        return [pa.repeat(batch.get_total_buffer_size(), len(batch))]

    sizes = [
        row.size
        for row in batches.map_documents(
            texts, "text", measure_batch_size, "size long"
        ).collect()
    ]
    assert len(sizes) == 200 and MEGABYTE < max(sizes) <= batches.SLICE_SIZE


def test_preserves_session_batch_size_and_slices_oversized_batches(texts):
    session = texts.sparkSession
    session.conf.set(batches.BATCH_BYTES_SETTING, "32m")
    slice_size_udf = batches.make_text_udf(
        session, lambda batch: pa.repeat(batch.nbytes, len(batch)), "long"
    )
    sizes = [size for (size,) in texts.select(slice_size_udf("text")).collect()]
    assert len(sizes) == 200 and max(sizes) <= batches.SLICE_SIZE
    assert session.conf.get(batches.BATCH_BYTES_SETTING) == "32m"

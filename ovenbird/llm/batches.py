"""Helpers for processing Arrow batches inside tasks, in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ovenbird.operators.walks import map_batches, register_pickle_by_value

# Number of text bytes or ids that a task processes at once. Its working arrays are a small multiple of this.
SLICE_SIZE = 1 << 22

# Spark includes the row that crosses the size limit in the batch, so request slightly less than one slice.
BATCH_BYTES = SLICE_SIZE - SLICE_SIZE // 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the flattened data, followed by the final end offset."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)]
    )


def get_data_buffer(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    start, stop = np.frombuffer(offsets, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the bytes of ``data`` between consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.flatten().to_numpy().astype("<u4"), 4 * get_offsets(ids))


def iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``SLICE_SIZE``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the size of ``column`` in each stays within ``SLICE_SIZE``."""
    return (
        batch[span]
        for batch in batches
        for span in iter_slices(get_offsets(batch[column]))
    )


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition, sliced by ``column``, through ``func``, which yields the columns of each output batch."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        yield from func(slice_batches(batches, column))
        _release_memory()

    return map_batches(df, process_partition, schema)


def map_documents(
    docs: DataFrame, column: str, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of ``column`` and return ``doc_id`` plus the output columns in ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return ((batch["doc_id"], *compute(batch[column])) for batch in batches)

    return map_slices(
        docs.select("doc_id", column), column, process_batches, f"doc_id long, {schema}"
    )


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[..., Column]:
    """Create an Arrow UDF with return type ``kind`` that applies ``compute`` to each slice of a text column."""
    register_pickle_by_value()
    _limit_arrow_batch_size(spark)

    @arrow_udf(kind)
    def text_udf(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [compute(texts[span]) for span in iter_slices(get_offsets(texts))]
        )
        _release_memory()
        return values

    return text_udf


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily calls ``build()`` once per Python worker and caches the result across tasks.

    ``build`` is broadcast, so it must not capture anything that grows with the corpus.
    """
    register_pickle_by_value()
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_build


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a batch size.

    Both the JVM and the Python worker hold a full batch off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release memory pooled by the Arrow and NumPy allocators, which an idle worker would otherwise never free."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

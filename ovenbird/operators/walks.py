"""Running a short sequential rule over sorted partitions, for the few rules that no window can state."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ovenbird


def register_pickle_by_value() -> None:
    """Let this package's functions travel inside the tasks, so that executors need no installed copy of it."""
    cloudpickle.register_pickle_by_value(ovenbird)


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``step`` as Arrow batches. For each output batch it yields the columns."""
    register_pickle_by_value()
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in step(batches)
        )

    return rows.mapInArrow(run, result_type)


def walk_partitions(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``step`` as tuples, in Arrow batches, and return the tuples it yields."""

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        # Several times faster than converting value by value, and still exact for 64-bit ids beside nulls.
        return zip(
            *(
                column.to_pandas(integer_object_nulls=True).tolist()
                for column in batch.columns
            )
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        results = step(row for batch in batches for row in rows_of(batch))
        while chunk := list(islice(results, 10_000)):
            yield [list(column) for column in zip(*chunk)]

    return map_batches(rows, run, schema)


def process_lanes(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """As :func:`walk_partitions`, with the rows of each ``lane`` together and in ``seq`` order."""
    return walk_partitions(
        rows.repartition("lane").sortWithinPartitions("lane", "seq"), step, schema
    )


def get_max_lane_size(rows: DataFrame) -> int:
    """The most rows in any ``lane``. Callers check this against their limit before they walk."""
    return rows.groupBy("lane").count().agg(F.max("count")).first()[0] or 0

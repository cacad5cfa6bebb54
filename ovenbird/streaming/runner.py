"""File stream sources and exactly-once micro-batch commits.

A streaming job stores everything under its ``out_dir``: Spark's checkpoint, and a snapshot store with one
version per batch. Each version records its batch ID, so a batch that Spark replays after a restart is not applied twice.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird import schemas
from ovenbird.sources.scratch import materialize, step_scratch
from ovenbird.sources.snapshots import Snapshot, SnapshotStore, TableWrite

# Takes the current state and a micro-batch, and returns the table writes that produce the next state.
BatchHandler = Callable[[Snapshot, DataFrame], Mapping[str, TableWrite]]


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum number of files per micro-batch, and the trigger interval.

    If ``every`` (such as "1 minute") is not set, the job processes all available files and then returns.
    """

    files_per_batch: int = 1000
    every: str | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(schemas.get_schema_ddl(table)).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # Using a glob lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def run_stream(
    stream: DataFrame,
    out_dir: str,
    batch_handler: BatchHandler,
    trigger_config: TriggerConfig,
    ordered: bool = False,
) -> Snapshot:
    """Run ``batch_handler`` on every micro-batch of the stream and return the latest snapshot.

    For an aggregated stream, a batch contains the updated groups. With ``ordered``, a batch with a ``seq`` at or below
    the highest one already processed fails the job, because committed decisions are never revised.
    """
    spark = stream.sparkSession
    store = SnapshotStore(spark, out_dir)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with step_scratch(spark):
            # Even a skipped batch must be fully consumed, or Spark's own state store would not advance.
            batch, state = materialize(batch, spark), store.latest()
            if not state.tables or batch_id > state.progress["batch"]:
                progress = (
                    {"last_seq": _validate_batch_order(state, batch)} if ordered else {}
                )
                store.advance(
                    state, batch_handler(state, batch), batch=batch_id, **progress
                )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/checkpoint"
    )
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer.foreachBatch(commit_batch).trigger(
        **trigger_options
    ).start().awaitTermination()
    if not store.latest().tables:
        commit_batch(spark.createDataFrame([], stream.schema), -1)
    return store.latest()


def _validate_batch_order(state: Snapshot, batch: DataFrame) -> int | None:
    last_seq = state.progress.get("last_seq")
    min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return last_seq
    if last_seq is not None and min_seq <= last_seq:
        raise ValueError(
            f"request {min_seq} arrived after request {last_seq} had been decided"
        )
    return max_seq

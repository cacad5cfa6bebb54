"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ovenbird.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Stored as a Spark local property so that a step's worker threads inherit it and unrelated threads do not see it.
_STEP_FOLDER_KEY = "ovenbird.scratch.folder"

_roots: dict[str, str] = {}
_roots_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _roots_lock:
        if app_id not in _roots:
            _roots[app_id] = files.create_temporary_folder(spark, get_shared_dir(spark))
    return spark.sparkContext.getLocalProperty(_STEP_FOLDER_KEY) or _roots[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def step_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's intermediate results on exit, so that long-running jobs do not accumulate them."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_STEP_FOLDER_KEY)
    with files.passing_folder(spark, _get_scratch_root(spark)) as folder:
        sc.setLocalProperty(_STEP_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEP_FOLDER_KEY, previous_folder)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, using the ``spark`` session if given.

    This computes ``df`` once and truncates its lineage like a checkpoint. It also enables column pruning and
    partition pruning on ``partition_by``, and gives the planner an accurate size for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path)

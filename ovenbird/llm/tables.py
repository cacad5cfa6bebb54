"""Helpers for reading corpus tables and selecting the holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the deterministic 25% holdout set, used for evaluation and never for training."""
    return crc32(col(id_column).cast("string")) % 4 == 2

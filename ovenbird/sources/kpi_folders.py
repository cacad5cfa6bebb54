"""Read and write the KPI tables published for the dashboard, stored as one JSON Lines folder per KPI."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ovenbird.operators.kpis import KPIS
from ovenbird.session import run_concurrently
from ovenbird.sources import files

EMPTY_MARKER = "_EMPTY_OUTPUT.txt"

# Marker contents after a run with no valid lines, and after a later successful run. The marker is overwritten
# because jobs never delete each other's files.
EMPTY_NOTE = "The last run found no line with both a readable date and an amount.\n"
CLEARED_NOTE = "Cleared: a later run has published KPIs.\n"


def write_kpis(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str
) -> None:
    """Overwrite each KPI's folder with one sorted file. Only the final aggregates are shuffled to one partition."""

    def write_kpi(name: str) -> None:
        sorted_df = tables[name].repartition(1).sortWithinPartitions(*KPIS[name].order)
        sorted_df.write.json(
            f"{out_dir}/{name}", mode="overwrite", ignoreNullFields=False
        )

    run_concurrently(spark, {name: partial(write_kpi, name) for name in tables})
    if is_marked_empty(spark, out_dir):
        files.write_text(spark, f"{out_dir}/{EMPTY_MARKER}", CLEARED_NOTE)


def mark_empty(spark: SparkSession, out_dir: str) -> None:
    """Write a marker file indicating that the run had nothing to publish."""
    files.write_text(spark, f"{out_dir}/{EMPTY_MARKER}", EMPTY_NOTE)


def is_marked_empty(spark: SparkSession, out_dir: str) -> bool:
    """Check whether the last run for ``out_dir`` had nothing to publish."""
    marker_path = f"{out_dir}/{EMPTY_MARKER}"
    return (
        files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) != CLEARED_NOTE
    )


def read_kpi(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a KPI's ``*.json`` files, dropping malformed lines. Return an empty DataFrame if the folder is missing."""
    folder = f"{out_dir}/{name}"
    schema = KPIS[name].schema
    if not files.exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.json(folder, schema, mode="DROPMALFORMED", pathGlobFilter="*.json")
    return df.dropna(how="all")


def read_kpis(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read all five published KPI tables, keyed by name. They are empty if the last run had nothing to publish."""
    is_current = lit(not is_marked_empty(spark, out_dir))
    return {name: read_kpi(spark, out_dir, name).filter(is_current) for name in KPIS}

"""Shared helpers for batch jobs: loading inputs, formatting reports and committing processed requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ovenbird.functions.dates import DateLike, to_datetime
from ovenbird.operators.ledger import post_entries
from ovenbird.operators.recipes import get_active_recipe_lines
from ovenbird.operators.sales import clean_sales, filter_valid_sales
from ovenbird.operators.verdicts import filter_by_operation, get_rejected_requests
from ovenbird.schemas import LEDGER, REQUESTS
from ovenbird.sources.snapshots import Snapshot, TableWrite, append, replace

QUARANTINE = "quarantine"

# Default as-of date for stock reports.
DEFAULT_AS_OF = "2026-01-01"

# Progress metadata key for the per-operation high-water mark: the last ``seq`` processed into a snapshot.
_APPLIED_TABLE = "applied"


def format_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns or SQL expressions (all columns by default), casting decimals to doubles."""
    selected = df.selectExpr(*columns) if columns else df
    return selected.selectExpr(
        *(
            f"CAST({name} AS DOUBLE) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in selected.dtypes
        )
    )


def load_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales lines with typed columns and decimal monetary amounts."""
    return clean_sales(Snapshot.open(spark, data_dir)["ventas"])


def load_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales lines that have a timestamp and an amount."""
    return filter_valid_sales(load_cleaned_sales(spark, data_dir))


def load_active_recipe_lines(snapshot: Snapshot) -> DataFrame:
    """Load the recipe lines of active ingredients, joined with the ingredient details."""
    return get_active_recipe_lines(
        snapshot["receta_ingredientes"], snapshot["ingredientes"]
    )


def load_pruned_ledger(
    snapshot: Snapshot, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Load the ledger, pruning month partitions that fall entirely outside the date range."""
    partition_filter = lit(True)
    if start:
        partition_filter &= col("month") >= to_datetime(start).isoformat()[:7]
    if end:
        partition_filter &= col("month") <= to_datetime(end).isoformat()[:7]
    return snapshot.read(LEDGER, partition_filter)


def build_stock_writes(
    snapshot: Snapshot, stock: DataFrame, entries: DataFrame
) -> dict[str, TableWrite]:
    """Build the writes that overwrite the stock table and append the corresponding ledger entries."""
    posted_entries = post_entries(entries, snapshot[LEDGER])
    return {
        "stock": replace(stock),
        LEDGER: append(posted_entries, month_from="fecha_movimiento"),
    }


def load_requests(
    snapshot: Snapshot, *operations: str, log: str = REQUESTS
) -> DataFrame:
    """Load all requests for the given operations from a request log."""
    return filter_by_operation(snapshot[log], *operations)


def load_pending_requests(
    snapshot: Snapshot, *operations: str, log: str = REQUESTS
) -> DataFrame:
    """Load the unprocessed requests for the given operations, based on the snapshot's high-water marks."""
    requests = load_requests(snapshot, *operations, log=log)
    for operation, last_seq in snapshot.progress.get(_APPLIED_TABLE, {}).items():
        if operation in operations:
            requests = requests.filter(
                (col("operacion") != operation) | (col("seq") > last_seq)
            )
    return requests


def commit(
    snapshot: Snapshot,
    out_dir: str | None,
    job_name: str,
    requests: DataFrame,
    verdicts: DataFrame,
    writes: Mapping[str, TableWrite],
    quarantine_table: str = QUARANTINE,
) -> Snapshot:
    """Publish a job's writes, quarantine the rejected requests, and mark all ``requests`` as processed."""

    def compute_progress() -> dict[str, dict[str, int]]:
        last_seqs = requests.groupBy("operacion").agg(F.max("seq")).collect()
        return {
            _APPLIED_TABLE: {
                **snapshot.progress.get(_APPLIED_TABLE, {}),
                **dict(map(tuple, last_seqs)),
            }
        }

    return snapshot.publish(
        out_dir,
        job_name,
        {**writes, quarantine_table: append(get_rejected_requests(requests, verdicts))},
        compute_progress,
    )

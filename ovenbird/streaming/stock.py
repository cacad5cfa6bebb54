"""Streaming jobs for stock counts, stock issues and ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, max_by, struct

from ovenbird.functions.dates import format_month_or_unknown
from ovenbird.operators import stock_changes
from ovenbird.operators.joins import union_by_name
from ovenbird.operators.ledger import flow_total_aggs
from ovenbird.operators.stock_changes import COUNTED, LOT_KEY
from ovenbird.operators.validation import validate_stock
from ovenbird.operators.verdicts import (
    filter_accepted,
    filter_by_operation,
    get_rejected_requests,
)
from ovenbird.plans.common import QUARANTINE, format_report
from ovenbird.schemas import LEDGER, REQUESTS
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, TableWrite, append, merge
from ovenbird.streaming.runner import TriggerConfig, read_table_stream, run_stream


def stream_stock_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the stock count with the highest ``seq`` per lot into ``latest_counts``, regardless of arrival order."""
    ingredients = Snapshot.open(spark, data_dir)["ingredientes"]

    def process_batch(state: Snapshot, requests: DataFrame) -> dict[str, TableWrite]:
        verdicts = materialize(
            stock_changes.bookable(validate_stock(requests), ingredients)
        )
        counts = filter_accepted(verdicts).selectExpr(
            *LOT_KEY, "seq AS last_seq", *COUNTED, "1L AS counts"
        )
        if "latest_counts" in state:
            counts = counts.unionByName(
                state.read("latest_counts", keys=counts.select(*LOT_KEY))
            )
        latest_counts = counts.groupBy(*LOT_KEY).agg(
            F.max("last_seq").alias("last_seq"),
            *(max_by(column, "last_seq").alias(column) for column in COUNTED),
            F.sum("counts").alias("counts"),
        )
        return {
            "latest_counts": merge(latest_counts, *LOT_KEY),
            QUARANTINE: append(get_rejected_requests(requests, verdicts)),
        }

    stream = filter_by_operation(
        read_table_stream(spark, data_dir, REQUESTS, pace), "stock.upsert"
    )
    return format_report(
        run_stream(stream, out_dir, process_batch, pace)["latest_counts"]
    )


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply incoming stock issues, and append to ``alerts`` whenever one leaves a lot low or raises its urgency.

    The lots in ``data_dir`` are the initial state. After the first batch, only lots whose quantity changed are written.
    """
    tables = Snapshot.open(spark, data_dir)

    def process_batch(state: Snapshot, requests: DataFrame) -> dict[str, TableWrite]:
        is_initialized = "stock" in state
        lots = (
            materialize(state.read("stock", keys=requests.select("ingrediente_id")))
            if is_initialized
            else tables["stock"]
        )
        issue_result = stock_changes.issue_stock(requests, lots, tables["ingredientes"])
        updated_lots = (
            issue_result.stock.join(lots, ["id", "cantidad_disponible"], "left_anti")
            if is_initialized
            else issue_result.stock
        )
        return {
            "stock": merge(updated_lots, "ingrediente_id", "id"),
            "alerts": append(stock_changes.urgency_changes(issue_result.takes, lots)),
            QUARANTINE: append(get_rejected_requests(requests, issue_result.verdicts)),
        }

    stream = filter_by_operation(
        read_table_stream(spark, data_dir, REQUESTS, pace), "stock.issue"
    )
    return format_report(
        run_stream(stream, out_dir, process_batch, pace, ordered=True)["alerts"]
    )


def stream_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Archive the ledger by month and maintain ``ledger_totals`` per ingredient and month.

    Rows that differ only in their ID are duplicates: the entry is counted once, and the extra rows as ``repeats``.
    Deduplication and the totals use keyed streaming state, so a batch never reads tables written by earlier batches.
    """
    merge_keys = ["ingrediente_id", "month"]
    entries = read_table_stream(spark, data_dir, LEDGER, pace)
    deduplicated = entries.drop("id").dropDuplicates()
    totals = (
        union_by_name(
            deduplicated.withColumn("fresh", lit(True)),
            entries.select("ingrediente_id", "fecha_movimiento"),
        )
        .groupBy(
            "ingrediente_id", format_month_or_unknown("fecha_movimiento").alias("month")
        )
        .agg(
            expr("count(fresh) AS entries"),
            expr("count_if(fresh IS NULL) - count(fresh) AS repeats"),
            *flow_total_aggs("total_entradas", "total_salidas"),
        )
    )

    def process_batch(_: Snapshot, batch: DataFrame) -> dict[str, TableWrite]:
        new_entries, updated_totals = (
            batch.filter(isnotnull(column)).select(f"{column}.*")
            for column in ("posted", "totals")
        )
        return {
            LEDGER: append(new_entries, month_from="fecha_movimiento"),
            "ledger_totals": merge(updated_totals, *merge_keys),
        }

    combined = union_by_name(
        entries.select(struct("*").alias("posted")),
        totals.select(struct("*").alias("totals")),
    )
    return format_report(
        run_stream(combined, out_dir, process_batch, pace)["ledger_totals"]
    )

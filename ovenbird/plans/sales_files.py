"""Sales pipeline I/O jobs: ingest CSV exports and publish KPI folders for the dashboard."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, min_by

from ovenbird.operators import kpis, sales
from ovenbird.plans.common import format_report
from ovenbird.sources import exports, files, kpi_folders
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, replace

log = logging.getLogger(__name__)

KPI_INPUT_COLUMNS = (
    "order_id",
    "pizza_name",
    "pizza_category",
    "pizza_size",
    "order_date_std",
    "order_hour",
    "quantity_i",
    "amount",
    "valid",
)


def run_sales_etl(
    spark: SparkSession, data_path: str, out_dir: str, month_first: bool = False
) -> DataFrame:
    """Clean a CSV export, overwrite the five KPI folders and return their contents.

    The CSV is parsed once for the row counts and all five KPIs. If it has no valid lines, the job writes a
    marker file and returns no rows, and the dashboard feed stays empty until the next run with valid data.
    """
    clean = partial(sales.clean_sales, month_first=month_first)
    lines = exports.read_sales_csv(
        spark, data_path, derive=clean, columns=KPI_INPUT_COLUMNS
    )
    totals = materialize(kpis.aggregate_label_totals(lines))
    # Every grouping covers all lines, so count from the hourly one, which has at most 25 rows.
    counts = sales.count_total_and_valid_rows(
        totals.filter("grouped_by = 'order_hour'"), weight="lines"
    ).first()
    log.info(
        "%s: total_rows=%d valid_rows=%d",
        data_path,
        counts.total_rows,
        counts.valid_rows,
    )
    kpi_tables = kpis.compute_all_kpis(
        sales.filter_valid_sales(lines), sales.filter_valid_sales(totals)
    )
    if not counts.valid_rows:
        kpi_folders.mark_empty(spark, out_dir)
        return format_report(kpis.union_kpis(kpi_tables))
    kpi_folders.write_kpis(spark, kpi_tables, out_dir)
    return kpis.union_kpis(kpi_folders.read_kpis(spark, out_dir))


def dashboard_feed(spark: SparkSession, kpi_dir: str) -> DataFrame:
    """Build dashboard chart series from the published KPI folders, skipping malformed lines and missing folders."""
    return kpis.build_kpi_series(kpi_folders.read_kpis(spark, kpi_dir))


def ingest_exports(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV exports with varying separators and headers, and return a summary per export.

    Publishes all rows as the table ``ventas``, so ``out_dir`` can serve as the input of any sales report. A rerun
    into the same ``out_dir`` is a no-op, and is rejected if any export has changed since the original run.
    """
    listing_digest = exports.compute_listing_digest(spark, exports_dir)
    lines = exports.read_text_lines(spark, exports_dir)
    export_metadata = exports.describe_exports(spark, exports_dir, lines)
    raw_sales = exports.read_exports(spark, exports_dir, export_metadata, lines)
    empty_snapshot = Snapshot(spark, files.qualify_path(spark, exports_dir))
    published = empty_snapshot.publish(
        out_dir,
        "ingest_exports",
        {"ventas": replace(raw_sales)},
        lambda: {"files": listing_digest},
    )

    totals = (
        sales.clean_sales(published["ventas"])
        .groupBy("archivo")
        .agg(
            count("*").alias("total_rows"),
            count_if("valid").alias("valid_rows"),
            expr("round(sum(IF(valid, amount, NULL)), 2) AS sales"),
            expr("max(IF(valid, order_ts, NULL)) AS last_ts"),
        )
    )
    separators = export_metadata.groupBy("archivo").agg(
        min_by("separator", "file").alias("separator")
    )
    return format_report(
        separators.join(totals, "archivo", "left").fillna(
            0, ["total_rows", "valid_rows"]
        )
    )

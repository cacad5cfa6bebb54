"""Daily KPIs from a stream of sales exports."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import sales
from ovenbird.plans.common import format_report
from ovenbird.plans.daily_refresh import DAILY, DAILY_COLUMNS, build_daily_writes
from ovenbird.sources.snapshots import Snapshot, TableWrite, append
from ovenbird.streaming.runner import TriggerConfig, read_table_stream, run_stream


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the daily KPIs, and append invalid lines to ``sales_quarantine``.

    There is no watermark: exports can arrive months late, and a late line still updates the KPIs for its order date.
    """
    raw_sales = read_table_stream(spark, data_dir, "ventas", pace)
    lines = sales.clean_sales(raw_sales.selectExpr("*", "struct(*) AS raw")).selectExpr(
        "order_date_std",
        "order_id",
        "amount",
        "quantity_i",
        "valid",
        "IF(valid, NULL, raw) AS unusable",
    )

    def process_batch(state: Snapshot, batch: DataFrame) -> dict[str, TableWrite]:
        daily_writes = build_daily_writes(
            state, sales.filter_valid_sales(batch), state.version + 1
        )
        return {
            **daily_writes,
            "sales_quarantine": append(batch.filter("NOT valid").select("unusable.*")),
        }

    return format_report(
        run_stream(lines, out_dir, process_batch, pace)[DAILY], *DAILY_COLUMNS
    )

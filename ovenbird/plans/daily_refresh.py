"""Incremental refresh of the daily KPI table, one load of exported sales lines at a time.

Sums are additive, but distinct counts are not. The state therefore also stores the orders already counted for
each day, partitioned by month, and a load is deduplicated only against the partitions it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc, zeroifnull

from ovenbird.operators import kpis, sales
from ovenbird.plans.common import format_report
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import (
    Snapshot,
    SnapshotStore,
    TableWrite,
    append,
    merge,
    build_month_filter,
)

DAILY = "daily_kpis"
COUNTED_ORDERS = "counted_orders"
DAILY_COLUMNS = ("order_date_std", "daily_sales", "daily_qty", "orders", "avg_ticket")


def refresh_daily_kpis(
    spark: SparkSession, data_dir: str, out_dir: str, load_id: int
) -> DataFrame:
    """Merge the ``ventas`` table of one load into the daily KPIs stored in ``out_dir``."""
    return merge_load(Snapshot.open(spark, data_dir)["ventas"], load_id, out_dir)


def merge_load(raw_sales: DataFrame, load_id: int, state_dir: str) -> DataFrame:
    """Merge raw sales lines into the stored daily table and return it. Already processed loads are skipped."""
    store = SnapshotStore(raw_sales.sparkSession, state_dir)
    state = store.latest()
    processed_loads = state.progress.get("loads", [])
    if load_id not in processed_loads:
        valid_sales = sales.filter_valid_sales(sales.clean_sales(raw_sales))
        state = store.advance(
            state,
            build_daily_writes(state, valid_sales, load_id),
            loads=[*processed_loads, load_id],
        )
    return format_report(state[DAILY], *DAILY_COLUMNS, "last_load")


def build_daily_writes(
    state: Snapshot, valid_sales: DataFrame, load_id: int
) -> dict[str, TableWrite]:
    """Build the writes that merge valid sales lines into ``state``. Only the affected days are rewritten."""
    order_key = ["order_date_std", "order_id"]
    order_totals = valid_sales.groupBy(order_key).agg(
        F.sum("amount").alias("amount"), F.sum("quantity_i").alias("daily_qty")
    )
    order_totals = materialize(order_totals)
    new_orders = order_totals.filter("order_id IS NOT NULL").select(order_key)
    partial_aggs = order_totals.drop("order_id").withColumn("last_load", lit(load_id))
    if DAILY in state:
        counted_orders = state.read(
            COUNTED_ORDERS,
            build_month_filter(order_totals, "order_date_std"),
            keys=new_orders,
        )
        new_orders = materialize(
            new_orders.join(counted_orders, order_key, "left_anti")
        )
        partial_aggs = partial_aggs.unionByName(
            state.read(DAILY, keys=order_totals.select("order_date_std")),
            allowMissingColumns=True,
        )
    partial_aggs = partial_aggs.unionByName(
        new_orders.selectExpr("order_date_std", "1L AS orders"),
        allowMissingColumns=True,
    )
    daily_totals = partial_aggs.groupBy("order_date_std").agg(
        F.sum("amount").alias("amount"),
        F.sum("daily_qty").alias("daily_qty"),
        zeroifnull(F.sum("orders")).alias("orders"),
        F.max("last_load").alias("last_load"),
    )
    orders_by_month = new_orders.withColumn(
        "first_day", trunc("order_date_std", "month")
    ).hint("rebalance", "first_day")
    return {
        DAILY: merge(kpis.with_daily_ratios(daily_totals), "order_date_std"),
        COUNTED_ORDERS: append(
            orders_by_month.drop("first_day"), month_from="order_date_std"
        ),
    }

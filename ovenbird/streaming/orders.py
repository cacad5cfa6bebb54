"""Streaming jobs for order requests, order lines and deliveries.

None of them uses a watermark, because rows may arrive arbitrarily late and must still be counted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    when,
    window,
)

from ovenbird.functions.dates import to_epoch_millis
from ovenbird.functions.numbers import sum_where
from ovenbird.functions.text import trim_lower
from ovenbird.operators.inventory import compute_stock_on_hand, with_balance
from ovenbird.operators.joins import union_by_name
from ovenbird.operators.order_changes import LINE_KEY
from ovenbird.operators.order_intake import (
    DECISION_COLUMNS,
    as_batches,
    decide_orders,
    find_recipes,
)
from ovenbird.operators.orders import normalize_order_lines, first_line_aggs
from ovenbird.operators.preparation import ingredients_used, stored_lines, stored_needs
from ovenbird.operators.recipes import build_name_index
from ovenbird.operators.verdicts import filter_accepted, filter_by_operation
from ovenbird.plans.common import load_active_recipe_lines, format_report
from ovenbird.schemas import REQUESTS
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, TableWrite, append, merge
from ovenbird.streaming.runner import TriggerConfig, read_table_stream, run_stream

# An inactivity gap longer than this ends a cashier's shift.
SHIFT_GAP_HOURS = 4


def stream_place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Accept or reject each incoming order line against the stock remaining after all earlier accepted lines.

    Appends to ``decisions`` and updates the ingredient ``balances`` in the same commit, so a restart cannot deduct
    twice. The other tables in ``data_dir`` are the static initial state. Only the first batch reads their orders and
    lots: later batches look up their own orders in the keyed table ``last_lines``, and never read earlier decisions.
    """
    tables = Snapshot.open(spark, data_dir)
    recipe_lines = stored_lines(load_active_recipe_lines(tables))
    name_index = materialize(build_name_index(tables["recetas"]))

    def process_batch(state: Snapshot, requests: DataFrame) -> dict[str, TableWrite]:
        is_initialized = "balances" in state
        verdicts = find_recipes(requests, tables["recetas"], name_index)
        balances = (
            state["balances"]
            if is_initialized
            else compute_stock_on_hand(tables["stock"])
        )
        existing_lines = (
            state.read("last_lines", keys=filter_accepted(verdicts).select("order_id"))
            if is_initialized
            else tables["ordenes"]
        )
        verdicts = decide_orders(
            verdicts, stored_needs(recipe_lines, balances), existing_lines
        )

        usage = ingredients_used(as_batches(verdicts), recipe_lines)
        balances_with_usage = (
            with_balance(usage, balances)
            if is_initialized
            else balances.join(usage, "ingrediente_id", "left")
        )
        updated_balances = balances_with_usage.selectExpr(
            "ingrediente_id", "balance - coalesce(cantidad, 0) AS balance"
        )
        numbered_lines = (
            filter_accepted(verdicts)
            if is_initialized
            else union_by_name(
                filter_accepted(verdicts).select(*LINE_KEY), existing_lines
            )
        )
        return {
            "decisions": append(verdicts.select(*DECISION_COLUMNS)),
            "balances": merge(updated_balances, "ingrediente_id"),
            "last_lines": merge(
                numbered_lines.groupBy("order_id").agg(
                    F.max("line_no").alias("line_no")
                ),
                "order_id",
            ),
        }

    stream = filter_by_operation(
        read_table_stream(spark, data_dir, REQUESTS, pace), "order.create"
    )
    return run_stream(stream, out_dir, process_batch, pace, ordered=True)["decisions"]


def stream_kitchen_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``kitchen_load``: lines, pizzas and sales per 30-minute sliding window, for delivery and take-away."""
    lines = normalize_order_lines(
        filter_by_operation(
            read_table_stream(spark, data_dir, REQUESTS, pace), "order.create"
        )
    )
    windowed_totals = (
        lines.groupBy(
            window("ts", "30 minutes", "10 minutes"),
            expr("modo_entrega = 'domicilio' AS domicilio"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("pizzas"),
            F.sum("total_price").alias("sales"),
        )
        .selectExpr(
            "window.start AS window_start", "domicilio", "lines", "pizzas", "sales"
        )
    )

    def process_batch(_: Snapshot, updates: DataFrame) -> dict[str, TableWrite]:
        return {"kitchen_load": merge(updates, "window_start", "domicilio")}

    return format_report(
        run_stream(windowed_totals, out_dir, process_batch, pace)["kitchen_load"]
    )


def stream_cashier_shifts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each cashier's order lines by inactivity gap into ``shifts``, with revenue per shift.

    A late-arriving line can extend a stored shift or bridge two, in which case the merged shift replaces both.
    """
    lines = read_table_stream(spark, data_dir, "ordenes", pace).filter(
        "created_at IS NOT NULL"
    )
    lines = lines.select(
        trim_lower("correo_cajero").alias("cashier"),
        "created_at",
        "estado",
        "total_price",
    )

    def process_batch(state: Snapshot, batch: DataFrame) -> dict[str, TableWrite]:
        intervals = _aggregate_time_slots(batch).withColumn("stored", lit(False))
        if "shifts" in state:
            stored_shifts = state.read("shifts", keys=batch.select("cashier"))
            intervals = intervals.unionByName(
                stored_shifts.withColumn("stored", lit(True))
            )
        return {
            "shifts": merge(
                _compute_shift_changes(intervals),
                "cashier",
                "first_at",
                removed=isnull("last_at"),
            )
        }

    return format_report(run_stream(lines, out_dir, process_batch, pace)["shifts"])


def _aggregate_time_slots(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines into time slots too short to contain a shift gap, so the time range bounds rows per cashier."""
    slot = floor(
        to_epoch_millis(col("created_at")) / (SHIFT_GAP_HOURS * 3_600_000)
    ).alias("slot")
    is_cancelled = col("estado") == "cancelado"
    intervals = lines.groupBy("cashier", slot).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        count("*").alias("lines"),
        count_if(is_cancelled).alias("cancelled"),
        sum_where(~is_cancelled, "total_price").alias("takings"),
    )
    return intervals.drop("slot")


def _compute_shift_changes(intervals: DataFrame) -> DataFrame:
    """Return new and updated shifts, plus a tombstone (null ``last_at``) per stored shift merged into an earlier one."""
    cashier_window = Window.partitionBy("cashier").orderBy("first_at")
    gap = col("first_at") - F.max("last_at").over(
        cashier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shift_start = when(
        gap <= make_dt_interval(hours=lit(SHIFT_GAP_HOURS)), None
    ).otherwise(col("first_at"))
    sessionized = intervals.withColumn("opening", shift_start).withColumn(
        "start", F.max("opening").over(cashier_window)
    )
    shifts = sessionized.groupBy("cashier", col("start").alias("first_at")).agg(
        F.max("last_at").alias("last_at"),
        F.sum("lines").alias("lines"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("takings").cast("decimal(28,2)").alias("takings"),
        bool_and("stored").alias("unchanged"),
    )
    tombstones = sessionized.filter("stored AND first_at > start").select(
        "cashier", "first_at"
    )
    return (
        shifts.filter("NOT unchanged")
        .drop("unchanged")
        .unionByName(tombstones, allowMissingColumns=True)
    )


def stream_delivery_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``findings``: per order, whether its delivery is missing, duplicated, orphaned or has a status mismatch.

    The two streams are unioned and aggregated rather than joined, so the state is one row per order and a finding is
    updated whenever either side receives new rows.
    """
    orders = read_table_stream(spark, data_dir, "ordenes", pace).select(
        "order_id", "line_no", "modo_entrega", "estado"
    )
    deliveries = read_table_stream(spark, data_dir, "domicilios", pace).select(
        "order_id", "domicilio_id", "estado"
    )
    combined = orders.unionByName(deliveries, allowMissingColumns=True).withColumn(
        "estado", trim_lower("estado")
    )
    order_summary = combined.groupBy("order_id").agg(
        *first_line_aggs("modo_entrega", "estado"),
        count("domicilio_id").alias("deliveries"),
        F.max("domicilio_id").alias("domicilio_id"),
        max_by("estado", "domicilio_id").alias("delivery_estado"),
    )
    finding_expr = """CASE WHEN modo_entrega IS NULL THEN 'NO_ORDER'
                      WHEN deliveries = 0 THEN IF(modo_entrega = 'domicilio', 'NO_DELIVERY', NULL)
                      WHEN deliveries > 1 THEN 'DUPLICATE'
                      WHEN delivery_estado = estado THEN 'OK'
                      ELSE 'STATUS_DIFFERS' END AS finding"""

    def process_batch(_: Snapshot, updates: DataFrame) -> dict[str, TableWrite]:
        return {"findings": merge(updates, "order_id", removed=isnull("finding"))}

    findings = order_summary.selectExpr(
        "order_id", "deliveries", "domicilio_id", finding_expr
    )
    return run_stream(findings, out_dir, process_batch, pace)["findings"]

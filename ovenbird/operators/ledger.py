"""Post and aggregate stock ledger entries, and reconcile them with stock and orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    zeroifnull,
)

from ovenbird.functions.dates import DateLike, timestamp_literal, format_month
from ovenbird.functions.numbers import sum_where
from ovenbird.operators.changes import with_new_ids
from ovenbird.operators.grouping import spread
from ovenbird.operators.inventory import (
    select_ingredient_columns,
    compute_stock_on_hand,
    with_balance,
)
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.running import running, total
from ovenbird.operators.validation import DEFAULT_WASTE_PERCENT
from ovenbird.schemas import ISSUE, RECEIPT
from ovenbird.sources.scratch import materialize


def to_ledger_entries(
    df: DataFrame, kind: Column | str, line: Column | int = 0
) -> DataFrame:
    """Convert rows to ledger entries without ids. ``line`` orders the entries within a request."""
    return df.select(
        "seq",
        lit(line).cast("bigint").alias("line"),
        "ingrediente_id",
        lit(kind).alias("tipo_movimiento"),
        "motivo",
        "cantidad",
        "referencia",
        "usuario",
        col("ts").alias("fecha_movimiento"),
    )


def post_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign the ledger's next sequential ids to the entries in arrival order and return the rows to append."""
    return with_new_ids(entries, ledger, then_by=["line"]).select(ledger.columns)


def filter_issues(ledger: DataFrame) -> DataFrame:
    """Return the stock issues (outbound movements)."""
    return ledger.filter(col("tipo_movimiento") == ISSUE)


def flow_total_aggs(received_col: str, issued_col: str) -> list[Column]:
    """Build aggregate expressions, with the given aliases, for the quantities received and issued (0 if none)."""
    movement_types = {received_col: RECEIPT, issued_col: ISSUE}
    return [
        sum_where(col("tipo_movimiento") == kind, "cantidad").alias(name)
        for name, kind in movement_types.items()
    ]


def filter_entries(
    ledger: DataFrame,
    ingredient_id: int | None = None,
    kind: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return the entries that match all given filters.

    Both bounds are inclusive. A date without a time means midnight, so the rest of the end day is excluded.
    """
    if ingredient_id is not None:
        ledger = ledger.filter(col("ingrediente_id") == ingredient_id)
    if kind:
        ledger = ledger.filter(col("tipo_movimiento") == kind)
    if start:
        ledger = ledger.filter(col("fecha_movimiento") >= timestamp_literal(start))
    if end:
        ledger = ledger.filter(col("fecha_movimiento") <= timestamp_literal(end))
    return ledger


def summarize_movements(
    ledger: DataFrame, ingredients: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Compute total receipts, total issues and the entry count per ingredient for a period."""
    if not (start and end):
        raise ValueError(
            "a movement summary needs both the start and the end of its period"
        )
    totals = filter_entries(ledger, start=start, end=end).groupBy("ingrediente_id")
    totals = totals.agg(
        *flow_total_aggs("total_entradas", "total_salidas"),
        count("*").alias("total_movimientos"),
    )
    return select_ingredient_columns(ingredients, "nombre AS ingrediente").join(
        totals, "ingrediente_id"
    )


def get_movement_history(
    entries: DataFrame, ingredients: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest ``limit`` entries per ingredient, ranked by ``position``.

    The latest ``limit`` entries across all ingredients also get an ``overall_position``. Spark applies the limit
    within each input partition before the shuffle, so even a high-volume ingredient shuffles few rows.
    """
    newest_first = [desc("fecha_movimiento"), desc("id")]
    ranked = entries.withColumn(
        "position",
        row_number().over(Window.partitionBy("ingrediente_id").orderBy(newest_first)),
    )
    ingredient_details = select_ingredient_columns(
        ingredients, "nombre AS ingrediente_nombre", "unidad_medida"
    )
    latest_per_ingredient = materialize(
        ranked.filter(col("position") <= limit).join(
            ingredient_details, "ingrediente_id"
        )
    )
    latest_overall = (
        latest_per_ingredient.select("id", "fecha_movimiento")
        .orderBy(newest_first)
        .limit(limit)
    )
    latest_overall = latest_overall.select(
        "id", row_number().over(Window.orderBy(newest_first)).alias("overall_position")
    )
    return latest_per_ingredient.join(latest_overall, "id", "left")


def compute_daily_balance(ledger: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each ingredient's ``closing`` balance on days with movements, working backwards from current stock.

    The window runs over daily totals, so its size is bounded by the number of days regardless of entry volume.
    """
    daily_totals = (
        ledger.filter("fecha_movimiento IS NOT NULL")
        .groupBy("ingrediente_id", col("fecha_movimiento").cast("date").alias("day"))
        .agg(*flow_total_aggs("entradas", "salidas"))
    )
    later_days_window = (
        Window.partitionBy("ingrediente_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = daily_totals.withColumn(
        "gained_since",
        zeroifnull(F.sum(expr("entradas - salidas")).over(later_days_window)),
    )
    return with_balance(daily_totals, compute_stock_on_hand(stock)).withColumn(
        "closing", expr("balance - gained_since")
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` and ``group_size`` from a histogram distributed across tasks."""
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("group_size"))
    cumulative_counts = skew_safe_join(
        running(histogram, keys, [value_col], upto=total("copies")), group_sizes, keys
    )
    middle_values = cumulative_counts.filter(
        "2 * upto >= group_size AND 2 * (upto - copies) <= group_size"
    )
    return middle_values.groupBy(*keys, "group_size").agg(
        avg(value_col).alias("median")
    )


def find_outliers(
    ledger: DataFrame, factor: int = 20, min_entries: int = 5
) -> DataFrame:
    """Find entries whose quantity exceeds ``factor`` times the median for their ingredient and movement type.

    Groups with fewer than ``min_entries`` positive quantities are skipped.
    """
    group_keys = ["ingrediente_id", "tipo_movimiento"]
    entries = ledger.filter("cantidad > 0").select("id", *group_keys, "cantidad")
    medians = compute_group_medians(entries, group_keys, "cantidad").filter(
        col("group_size") >= min_entries
    )
    outliers = skew_safe_join(entries, medians, group_keys, "inner").filter(
        col("cantidad") > col("median") * factor
    )
    return outliers.withColumn(
        "ratio", expr("CAST(cantidad AS DOUBLE) / CAST(median AS DOUBLE)")
    )


def _union_and_sum(
    expected: DataFrame, issued: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both DataFrames and sum the non-key columns per key in a single shuffle. Missing totals default to 0."""
    combined = expected.unionByName(issued, allowMissingColumns=True)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return spread(combined, keys).groupBy(*keys).agg(*sums)


def reconcile_order_issues(
    orders: DataFrame, recipe_lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the order-ingredient pairs whose issued quantity differs from what the recipes require."""
    order_quantities = orders.groupBy("order_id", "receta_id").agg(
        F.sum("quantity").alias("pizzas")
    )
    requirements = recipe_lines.groupBy("receta_id", "ingrediente_id").agg(
        F.sum("cantidad_requerida").alias("need")
    )
    expected = skew_safe_join(order_quantities, requirements, "receta_id", "inner")
    expected = expected.selectExpr(
        "order_id", "ingrediente_id", "pizzas * need AS expected"
    )
    issued = filter_issues(ledger).selectExpr(
        "referencia AS order_id", "ingrediente_id", "cantidad AS issued"
    )
    issued = skew_safe_join(
        issued.filter("order_id IS NOT NULL"),
        orders.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    finding = expr(
        "CASE WHEN issued = 0 THEN 'MISSING' WHEN expected = 0 THEN 'UNEXPECTED' "
        "WHEN issued < expected THEN 'SHORT' ELSE 'EXCESS' END"
    )
    totals = _union_and_sum(expected, issued, ["order_id", "ingrediente_id"])
    return totals.filter("expected <> issued").withColumn("finding", finding)


def compute_usage_variance(
    orders: DataFrame, recipes: DataFrame, recipe_lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute issued minus expected usage per ingredient and month, flagging variances above the waste tolerance."""
    monthly_sales = (
        orders.filter("estado <> 'cancelado' AND created_at IS NOT NULL")
        .groupBy("receta_id", format_month("created_at").alias("month"))
        .agg(F.sum("quantity").alias("pizzas"))
    )
    waste_tolerances = recipes.selectExpr(
        "id AS receta_id",
        f"coalesce(tolerancia_merma, {DEFAULT_WASTE_PERCENT}) * 0.01 AS waste",
    )
    expected = monthly_sales.join(waste_tolerances, "receta_id").join(
        recipe_lines, "receta_id"
    )
    expected = expected.selectExpr(
        "ingrediente_id",
        "month",
        "pizzas * cantidad_requerida AS expected",
        "pizzas * cantidad_requerida * waste AS allowance",
    )
    issued = filter_issues(ledger).filter("fecha_movimiento IS NOT NULL")
    issued = issued.select(
        "ingrediente_id",
        format_month("fecha_movimiento").alias("month"),
        col("cantidad").alias("issued"),
    )
    variances = _union_and_sum(
        expected, issued, ["ingrediente_id", "month"]
    ).withColumn("variance", expr("issued - expected"))
    # Subtract first: comparing two max-precision decimals would round the allowance to the variance's scale of 2.
    return variances.withColumn("over_tolerance", expr("variance - allowance > 0"))

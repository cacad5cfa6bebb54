"""Analytics on valid sales lines: cube subtotals, trends, topping demand and sketch-based estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    row_number,
    sequence,
    substring,
    trunc,
    when,
    zeroifnull,
)

from ovenbird.functions.dates import format_month
from ovenbird.functions.text import parse_comma_list, null_if_empty
from ovenbird.operators.grouping import get_count_and_hot_keys, spread
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
SKETCH_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Exactly 52 weeks, so that each day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def order_key() -> Column:
    """Return a non-null key that groups lines by order, falling back to the line id when the order id is missing."""
    return coalesce(null_if_empty("order_id"), col("order_details_id"), lit(""))


def build_sales_cube(
    lines: DataFrame,
    line_count: int | None = None,
    hot_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate sales, units and distinct orders by month, category and size, including all subtotals.

    ``level`` is the grouping id (month = 4, category = 2, size = 1), which distinguishes subtotals from null labels.
    Passing both ``line_count`` (an upper bound on the number of lines) and ``hot_keys`` (the skewed values of
    :func:`order_key`) skips the pass that sizes the partitions. Neither affects the result.

    A distinct count over a cube would shuffle every line eight times. Instead, lines are shuffled once by order, and
    each order's first line in every group is flagged. The flags are additive, so the cube only runs over pre-aggregated
    cells. Hot keys are first aggregated per cell in a separate scan to avoid task skew.
    """
    dimensions = ["month", "pizza_category", "pizza_size"]
    levels = range(8)
    sum_exprs = [F.sum(name).alias(name) for name in ("amount", "quantity_i")]
    if line_count is None or hot_keys is None:
        line_count, hot_keys = get_count_and_hot_keys(lines, order_key())
    group_keys = ["order_id", "has_order", *dimensions]
    key_exprs = {
        "order_id": order_key(),
        "has_order": isnotnull("order_id"),
        "month": format_month("order_date_std"),
    }
    projected = lines.withColumns(key_exprs).select(*group_keys, "amount", "quantity_i")
    if hot_keys:
        is_hot_key = col("order_id").isin(*hot_keys)
        projected = projected.filter(~is_hot_key).union(
            projected.filter(is_hot_key).groupBy(group_keys).agg(*sum_exprs)
        )
    flagged = spread(projected, ["order_id"], line_count)

    # Every subset of the three dimensions is a prefix of one of their three rotations. Each sort passes only one
    # integer per line to the next: the length of the shortest prefix on which the line differs from the previous one.
    is_first_by_level = {}
    for rotation in range(3):
        sort_keys = dimensions[rotation:] + dimensions[:rotation]
        order_window = Window.partitionBy("order_id", "has_order").orderBy(*sort_keys)
        level, changed_prefix_length = 7, when(row_number().over(order_window) == 1, 0)
        is_first_by_level.setdefault(level, col(f"new_from_{rotation}") == 0)
        for prefix_length, name in enumerate(sort_keys, 1):
            level -= 4 >> dimensions.index(name)
            if level not in is_first_by_level:
                changed_prefix_length = changed_prefix_length.when(
                    ~lag(name).over(order_window).eqNullSafe(col(name)), prefix_length
                )
                is_first_by_level[level] = col(f"new_from_{rotation}") <= prefix_length
        flagged = flagged.withColumn(f"new_from_{rotation}", changed_prefix_length)

    flagged = flagged.withColumns(
        {
            f"opens_{level}": when(
                col("has_order") & is_first_by_level[level], 1
            ).otherwise(0)
            for level in levels
        }
    )
    sum_exprs += [F.sum(f"opens_{level}").alias(f"opens_{level}") for level in levels]
    cube = (
        flagged.groupBy(dimensions)
        .agg(*sum_exprs)
        .cube(dimensions)
        .agg(grouping_id().cast("int").alias("level"), *sum_exprs)
    )
    return cube.select(
        "level",
        *dimensions,
        F.round("amount", 2).alias("sales"),
        col("quantity_i").alias("qty"),
        get(array(*(f"opens_{level}" for level in levels)), "level").alias("orders"),
    )


def calculate_sales_trend(lines: DataFrame) -> DataFrame:
    """Calculate daily sales per category with a 7-day moving average, year-ago sales and a month-to-date total.

    Missing days between the first and last sale are filled with zero. The windows run over daily totals, so their
    size is bounded by the date range regardless of category size.
    """
    daily_sales = lines.groupBy(
        "pizza_category", col("order_date_std").alias("day")
    ).agg(F.sum("amount").alias("amount"))
    daily_sales = materialize(daily_sales)
    date_range = daily_sales.agg(sequence(F.min("day"), F.max("day"))).scalar()
    categories = (
        daily_sales.select("pizza_category")
        .distinct()
        .withColumn("calendar", date_range)
    )
    date_spine = categories.select(
        "pizza_category", explode("calendar").alias("day"), lit(0).alias("amount")
    )
    time_series = (
        daily_sales.unionByName(date_spine)
        .groupBy("pizza_category", "day")
        .agg(F.round(F.sum("amount"), 2).alias("sales"))
    )

    category_window = Window.partitionBy("pizza_category").orderBy("day")
    month_window = Window.partitionBy("pizza_category", trunc("day", "month")).orderBy(
        "day"
    )
    rolling_7d_window = category_window.rowsBetween(-6, 0)
    return time_series.withColumns(
        {
            "avg_7d": F.sum("sales").over(rolling_7d_window).cast("double")
            / count("*").over(rolling_7d_window),
            "year_ago": lag("sales", YEAR_OVER_YEAR_LAG_DAYS).over(category_window),
            "month_to_date": F.sum("sales").over(month_window),
        }
    )


def calculate_topping_demand(lines: DataFrame) -> DataFrame:
    """Calculate the line count, units and share of all lines per month and topping.

    Each distinct ingredient list is parsed only once per month.
    """
    ingredient_lists = lines.groupBy(
        format_month("order_date_std").alias("month"), "pizza_ingredients"
    )
    ingredient_lists = materialize(
        ingredient_lists.agg(
            count("*").alias("lines"), zeroifnull(F.sum("quantity_i")).alias("qty")
        )
    )
    monthly_totals = ingredient_lists.groupBy("month").agg(
        F.sum("lines").alias("all_lines")
    )
    topping_totals = (
        ingredient_lists.withColumn(
            "topping", explode(parse_comma_list("pizza_ingredients"))
        )
        .groupBy("month", "topping")
        .agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"))
    )
    return (
        skew_safe_join(topping_totals, monthly_totals, "month")
        .withColumn("share", expr("lines / all_lines"))
        .drop("all_lines")
    )


def order_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of order ids per day and category."""
    by_day_and_category = lines.filter("order_id IS NOT NULL").groupBy(
        "order_date_std", "pizza_category"
    )
    return by_day_and_category.agg(
        count("*").alias("lines"),
        hll_sketch_agg("order_id", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per category for each month, each year and ``all`` by merging the daily sketches."""
    month = format_month("order_date_std")
    period_sketches = sketches.withColumn(
        "period", explode(array(month, substring(month, 1, 4), lit("all")))
    )
    return period_sketches.groupBy("pizza_category", "period").agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("orders_estimate"),
    )


def estimate_ticket_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of ticket size (an order's daily total) for each month and ``all``."""
    by_order = lines.filter("order_id IS NOT NULL").groupBy(
        "order_date_std", "order_id"
    )
    tickets = by_order.agg(F.sum("amount").cast("double").alias("ticket"))
    period_tickets = tickets.withColumn(
        "period", explode(array(format_month("order_date_std"), lit("all")))
    )
    percentiles = period_tickets.groupBy("period").agg(
        count("*").alias("tickets"),
        percentile_approx("ticket", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return percentiles.selectExpr(
        "period", "tickets", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )

"""Sales and ingredient demand forecasts. All series are fitted together using grouped aggregations."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    date_add,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    pmod,
    sequence,
    try_divide,
    var_samp,
)

from ovenbird.functions.dates import DateLike, date_literal
from ovenbird.functions.numbers import sum_where
from ovenbird.functions.text import trim_lower
from ovenbird.operators.inventory import select_active_ingredients
from ovenbird.operators.ledger import filter_issues
from ovenbird.sources.scratch import materialize

HORIZON_WEEKS = 4

# Regressors for log chain-wide sales, in terms of ``offset`` (days from the forecast start): weekday indicators,
# a trend that flattens in the distant past, and annual seasonality.
CURVE_TERMS = (
    *(f"double(pmod(offset, 7) = {weekday})" for weekday in range(7)),
    "10 * expm1(offset / 3652.5D)",
    "sin(2 * pi() * offset / 365.25D)",
    "cos(2 * pi() * offset / 365.25D)",
)

# L2 penalty per term, equivalent to a prior of this many days with no effect. Prevents overfitting a short history.
RIDGE_PENALTY = 1.0

# Weekly decay factors for daily observation weights, in the sales curve and the category levels respectively.
CURVE_DECAY, LEVEL_DECAY = 0.99, 0.92

# Candidate weekly decay factors for exponential smoothing of ingredient demand.
DECAY_FACTORS = (0.7, 0.85, 0.93, 0.98)


def forecast_category_sales(lines: DataFrame, start: DateLike) -> DataFrame:
    """Forecast daily sales per category for four weeks from ``start``, training only on earlier days.

    The forecast is the chain-wide sales curve times the category's weekday level. Both are fitted on the full history
    with exponentially decaying weights. ``baseline`` is a seasonal naive forecast that repeats the last week, and
    ``actual`` is the observed sales.
    """
    offset = datediff("order_date_std", date_literal(start)).alias("offset")
    daily = lines.groupBy("pizza_category", offset).agg(F.sum("amount").alias("amount"))
    daily = daily.groupBy(trim_lower("pizza_category").alias("category"), "offset")
    daily = materialize(
        daily.agg(F.round(F.sum("amount"), 2).alias("sales")).filter("category <> ''")
    )
    history = daily.filter("offset < 0")
    curve = _fit_chain_sales_curve(history)

    eval_days = daily.filter(col("offset").between(-7, 7 * HORIZON_WEEKS))
    actuals = eval_days.groupBy("category").agg(
        expr("map_from_entries(collect_list(struct(offset, sales))) AS sales")
    )
    return (
        _estimate_weekday_levels(history.withColumn("level", col("sales") / curve))
        .join(actuals, "category", "left")
        .withColumn(
            "offset", explode(sequence("weekday", lit(7 * HORIZON_WEEKS - 1), lit(7)))
        )
        .select(
            "category",
            date_add(date_literal(start), "offset").alias("day"),
            expr("coalesce(sales[offset], 0) AS actual"),
            expr("coalesce(sales[weekday - 7], 0) AS baseline"),
            (col("level") * curve).alias("forecast"),
        )
    )


def _fit_chain_sales_curve(history: DataFrame) -> Column:
    """Fit a ridge regression on log daily totals and return the relative sales curve as a function of ``offset``."""
    totals = (
        history.groupBy("offset")
        .agg(log(F.sum("sales")).alias("logged"))
        .filter("logged IS NOT NULL")
    )
    observations = np.array(
        sorted(totals.selectExpr("offset", "logged", *CURVE_TERMS).collect())
    )
    offsets, log_sales, *regressors = observations.reshape(-1, 2 + len(CURVE_TERMS)).T
    design = np.array([np.ones_like(offsets), *regressors])
    weighted_design = design * CURVE_DECAY ** (-offsets / 7)
    penalties = np.diag([1e-9] + [RIDGE_PENALTY] * len(CURVE_TERMS))
    _, *coefficients = np.linalg.solve(
        weighted_design @ design.T + penalties, weighted_design @ log_sales
    )
    return exp(
        sum(
            expr(term) * float(coefficient)
            for term, coefficient in zip(CURVE_TERMS, coefficients)
        )
    )


def _estimate_weekday_levels(history: DataFrame) -> DataFrame:
    """Estimate each category's ``level`` per ``weekday`` as a weighted mean, treating days without sales as 0.

    Daily values are clipped at three times the weekday's median absolute level to limit outliers such as a catering
    order. Weekday means are then shrunk toward the category mean by the fraction of their variance explained by noise.
    """

    def decay_weighted_sum(term: str) -> Column:
        # Sum in a fixed order so that the forecast does not depend on input partitioning.
        return expr(
            f"aggregate(days, 0D, (so_far, day) -> so_far + pow({LEVEL_DECAY}, day.age) * {term})"
        )

    clip_limit = 3 * median(F.abs("level")).over(
        Window.partitionBy("category", "weekday")
    )
    clipped_levels = history.withColumn("weekday", pmod("offset", lit(7))).withColumns(
        {
            "age": expr("(-1 - offset) div 7"),
            "level": greatest(least("level", clip_limit), -clip_limit),
        }
    )
    weekday_stats = (
        clipped_levels.groupBy("category")
        .agg(
            F.min("offset").alias("first"),
            expr("sort_array(collect_list(struct(age, weekday, level))) AS days"),
        )
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn("days", expr("filter(days, day -> day.weekday = weekday)"))
        .withColumn(
            "faded", expr(f"pow({LEVEL_DECAY}, greatest((weekday - first) div 7, 1))")
        )
        .withColumn("weight", (1 - col("faded")) / (1 - LEVEL_DECAY))
        .withColumn("mean", decay_weighted_sum("day.level") / col("weight"))
        .withColumn(
            "variance",
            decay_weighted_sum("day.level * day.level") / col("weight")
            - col("mean") ** 2,
        )
        .withColumn(
            "noise",
            expr(
                f"variance * (1 - faded * faded) / {1 - LEVEL_DECAY**2}D / (weight * weight)"
            ),
        )
    )
    week_window = Window.partitionBy("category").orderBy("weekday").rowsBetween(-6, 6)
    grand_mean = avg("mean").over(week_window)
    between_variance = var_samp("mean").over(week_window)
    reliability = greatest(
        1 - try_divide(avg("noise").over(week_window), between_variance), lit(0.0)
    )
    return weekday_stats.select(
        "category",
        "weekday",
        (grand_mean + reliability * (col("mean") - grand_mean)).alias("level"),
    )


def forecast_ingredient_demand(
    ledger: DataFrame, ingredients: DataFrame, start: DateLike
) -> DataFrame:
    """Forecast weekly stock issues per active ingredient for four weeks from ``start``, training only on earlier weeks.

    Uses exponential smoothing on a log scale, treating weeks without issues as 0, which suits both intermittent and
    high-volume demand. All ingredients share the decay factor with the lowest error on the last four training weeks.
    """
    week = floor(
        datediff(col("fecha_movimiento").cast("date"), date_literal(start)) / 7
    ).alias("week")
    weekly = (
        filter_issues(ledger)
        .groupBy("ingrediente_id", week)
        .agg(F.sum("cantidad").alias("demand"))
    )
    weekly = weekly.filter(col("week") < HORIZON_WEEKS).withColumn(
        "logged", expr("log1p(greatest(demand, 0))")
    )

    def deterministic_sum(term: str) -> Column:
        # Sum as decimals so that the forecast does not depend on row order.
        return expr(f"double(coalesce(sum(CAST({term} AS DECIMAL(18,12))), 0))")

    def smooth_log_demand(origin: int) -> Column:
        terms = (
            f"IF(week < {origin}, logged * {1 - decay} * pow({decay}, {origin} - 1 - week), 0)"
            for decay in DECAY_FACTORS
        )
        return array(*map(deterministic_sum, terms))

    fitted = weekly.groupBy("ingrediente_id").agg(
        F.min("week").alias("first_seen"),
        smooth_log_demand(-HORIZON_WEEKS).alias("trials"),
        deterministic_sum(
            f"IF(week BETWEEN {-HORIZON_WEEKS} AND -1, logged / {HORIZON_WEEKS}, 0)"
        ).alias("target"),
        smooth_log_demand(0).alias("levels"),
        array(
            *(
                sum_where(col("week") == offset, "demand")
                for offset in range(-1, HORIZON_WEEKS)
            )
        ).alias("demands"),
    )
    fitted = materialize(
        fitted.filter("first_seen < 0").join(
            select_active_ingredients(ingredients), "ingrediente_id"
        )
    )

    errors = array(
        *(
            deterministic_sum(f"pow(trials[{index}] - target, 2)")
            for index in range(len(DECAY_FACTORS))
        )
    )
    best_index, history_weeks = fitted.agg(
        array_position(errors, array_min(errors)) - 1, -F.min("first_seen")
    ).first()
    bias_correction = 1 - DECAY_FACTORS[best_index] ** (history_weeks or 1)
    return fitted.withColumn(
        "ahead", explode(sequence(lit(0), lit(HORIZON_WEEKS - 1)))
    ).select(
        "ingrediente_id",
        date_add(date_literal(start), col("ahead") * 7).alias("week"),
        expr("demands[ahead + 1] AS actual"),
        expr("demands[0] AS baseline"),
        expm1(col("levels")[best_index] / bias_correction).alias("forecast"),
    )

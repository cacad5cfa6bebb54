"""Inventory queries: balances, lots, low-stock alerts and reorder suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
    zeroifnull,
)

from ovenbird.functions.dates import (
    DateLike,
    date_literal,
    to_epoch_millis,
    timestamp_literal,
)
from ovenbird.functions.kitchen import round_by_unit, unit_decimals, urgency
from ovenbird.functions.text import fold_case_and_accents, null_if_empty, normalize_key
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.running import running, total

URGENCY_LEVELS = ("CRITICA", "ALTA", "MEDIA")


def select_ingredient_columns(ingredients: DataFrame, *columns: str) -> DataFrame:
    """Select the given ingredient columns or SQL expressions, plus ``ingrediente_id`` as the join key."""
    return ingredients.selectExpr("id AS ingrediente_id", *columns)


def select_active_ingredients(ingredients: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`select_ingredient_columns` to the active ingredients only."""
    return select_ingredient_columns(ingredients.filter("activo"), *columns)


def compute_stock_on_hand(stock: DataFrame) -> DataFrame:
    """Compute each ingredient's ``balance`` and number of ``lots``, including expired lots."""
    return stock.groupBy("ingrediente_id").agg(
        F.sum("cantidad_disponible").alias("balance"), count("*").alias("lots")
    )


def with_balance(df: DataFrame, balances: DataFrame) -> DataFrame:
    """Add the ``balance`` of each row's ingredient, defaulting to 0 if it has no lots."""
    joined = skew_safe_join(
        df, balances.select("ingrediente_id", "balance"), "ingrediente_id"
    )
    return joined.withColumn("balance", zeroifnull("balance"))


def check_ingredient_stock(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``stock_suficiente``, true if the balance covers the row's ``cantidad``. Rows are checked independently."""
    return with_balance(demands, compute_stock_on_hand(stock)).withColumn(
        "stock_suficiente", expr("cantidad <= balance")
    )


def list_ingredients(ingredients: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the active ingredients with their stock on hand and their ``position`` when sorted by name."""
    ingredient_stock = skew_safe_join(
        select_active_ingredients(ingredients, "nombre", "unidad_medida"),
        compute_stock_on_hand(stock),
        "ingrediente_id",
    )
    ingredient_stock = ingredient_stock.withColumns(
        {
            "lots": zeroifnull("lots"),
            "balance": zeroifnull("balance"),
            "name": fold_case_and_accents("nombre"),
        }
    )
    return running(
        ingredient_stock, [], ["name", "ingrediente_id"], position=total(lit(1))
    ).drop("name")


def get_stock_detail(
    stock: DataFrame, ingredients: DataFrame, ingredient_id: int | None = None
) -> DataFrame:
    """Return the lots of one or all active ingredients, adding quantities rounded to the unit's precision."""
    lots = (
        stock
        if ingredient_id is None
        else stock.filter(col("ingrediente_id") == ingredient_id)
    )
    details = select_active_ingredients(
        ingredients, "nombre", "unidad_medida", "proveedor"
    )
    return lots.join(details, "ingrediente_id").withColumns(
        {
            "decimals": unit_decimals("unidad_medida"),
            "disponible": round_by_unit("cantidad_disponible", "unidad_medida"),
            "minimo": round_by_unit("min_threshold", "unidad_medida"),
        }
    )


def find_low_stock(stock: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return the lots of active ingredients that are at or below their threshold, with their ``deficit``.

    Lots are checked independently, so an empty lot is reported even if the ingredient has stock in other lots.
    """
    low_stock_lots = get_stock_detail(
        stock.filter("cantidad_disponible <= min_threshold"), ingredients
    )
    return low_stock_lots.withColumnRenamed("id", "stock_id").withColumn(
        "deficit", expr("min_threshold - cantidad_disponible")
    )


def stock_alerts(stock: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Build one alert per low-stock lot, with its urgency level."""
    return find_low_stock(stock, ingredients).select(
        "stock_id",
        "ingrediente_id",
        "nombre",
        "unidad_medida",
        "proveedor",
        col("cantidad_disponible").alias("cantidad_actual"),
        col("min_threshold").alias("umbral_minimo"),
        "deficit",
        urgency(col("cantidad_disponible"), col("min_threshold")).alias("urgencia"),
    )


def sort_by_urgency(alerts: DataFrame) -> DataFrame:
    """Sort alerts from most to least urgent, then by name and stock id."""
    return alerts.orderBy(
        array_position(lit(list(URGENCY_LEVELS)), col("urgencia")),
        fold_case_and_accents("nombre"),
        "stock_id",
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Return a single row with the total alert count and the count per urgency level."""
    level_aliases = zip(URGENCY_LEVELS, ("criticas", "altas", "medias"))
    counts = [
        count_if(col("urgencia") == level).alias(name) for level, name in level_aliases
    ]
    return alerts.agg(count("*").alias("total_alertas"), *counts)


def suggest_reorders(
    stock: DataFrame, ingredients: DataFrame, as_of: DateLike
) -> DataFrame:
    """Suggest a purchase per low-stock lot: its deficit, rounded by unit, plus a margin to exceed the threshold."""
    low_stock_lots = find_low_stock(stock, ingredients).withColumn(
        "deficit", round_by_unit("deficit", "unidad_medida")
    )
    return low_stock_lots.filter("deficit > 0").withColumns(
        {
            "cantidad": expr("deficit + greatest(min_threshold * 0.1, 1)"),
            "referencia": concat(
                lit("COMPRA-"), to_epoch_millis(timestamp_literal(as_of))
            ),
            "ts": timestamp_literal(as_of),
        }
    )


def compute_expiry_exposure(
    stock: DataFrame, ingredients: DataFrame, as_of: DateLike
) -> DataFrame:
    """Compute the stock value per supplier and expiry bucket."""
    days_to_expiry = datediff("fecha_vencimiento", date_literal(as_of))
    bucket = (
        when(days_to_expiry < 0, "expired")
        .when(days_to_expiry <= 7, "week")
        .when(days_to_expiry <= 30, "month")
        .when(days_to_expiry > 30, "later")
    )
    stock_by_bucket = (
        stock.filter("cantidad_disponible > 0")
        .groupBy("ingrediente_id", bucket.otherwise("none").alias("bucket"))
        .agg(count("*").alias("lots"), F.sum("cantidad_disponible").alias("quantity"))
    )
    return (
        stock_by_bucket.join(
            select_ingredient_columns(ingredients, "proveedor", "costo_unitario"),
            "ingrediente_id",
        )
        .groupBy(null_if_empty(normalize_key("proveedor")).alias("proveedor"), "bucket")
        .agg(
            F.sum("lots").alias("lots"),
            count("*").alias("ingredients"),
            F.sum(expr("quantity * costo_unitario")).alias("value"),
        )
    )

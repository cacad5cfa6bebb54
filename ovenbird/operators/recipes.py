"""Recipe costing, availability checks, and lookup by name or by type and size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    lower,
    min_by,
    sort_array,
    split,
    struct,
    try_divide,
    upper,
    zeroifnull,
)

from ovenbird.functions.numbers import divide_to_cents
from ovenbird.functions.text import (
    fold_case_and_accents,
    ordered_string_agg,
    null_if_empty,
    default_if_empty,
)
from ovenbird.operators.inventory import (
    select_active_ingredients,
    compute_stock_on_hand,
    with_balance,
)
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.running import running, total
from ovenbird.operators.substrings import best_in_index, index_texts
from ovenbird.operators.validation import validate_stock_checks
from ovenbird.operators.verdicts import (
    filter_accepted,
    check_references,
    nullify_if_rejected,
)
from ovenbird.sources.scratch import materialize


def get_active_recipes(recipes: DataFrame) -> DataFrame:
    """Return the active recipes, keyed by ``receta_id``."""
    return recipes.filter("activa").withColumnRenamed("id", "receta_id")


def get_active_recipe_lines(
    recipe_lines: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return the recipe lines for active ingredients, enriched with ingredient name, unit and unit cost.

    The operators below expect this output as their ``recipe_lines`` argument.
    """
    active_ingredients = select_active_ingredients(
        ingredients, "nombre AS ingrediente", "unidad_medida", "costo_unitario"
    )
    return recipe_lines.withColumnRenamed("id", "line_id").join(
        active_ingredients, "ingrediente_id"
    )


def calculate_recipe_requirements(
    recipe_lines: DataFrame, balances: DataFrame
) -> DataFrame:
    """Sum the quantity required for one pizza by recipe and ingredient, and add the ingredient's stock balance."""
    by_ingredient = recipe_lines.groupBy(
        "receta_id", "ingrediente_id", "ingrediente", "unidad_medida", "costo_unitario"
    )
    return with_balance(
        by_ingredient.agg(F.sum("cantidad_requerida").alias("cantidad_requerida")),
        balances,
    )


def _estimated_cost() -> Column:
    return F.sum(expr("cantidad_requerida * costo_unitario")).alias("costo_estimado")


def _catalog_sort_keys() -> list[Column]:
    return [
        fold_case_and_accents("tipo_pizza").alias("type"),
        fold_case_and_accents("tamano").alias("size"),
        col("receta_id"),
    ]


def add_recipe_costs(df: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Add the recipe's ``costo_estimado`` (per pizza, excluding waste) and ``line_count`` to each row."""
    costs = recipe_lines.groupBy("receta_id").agg(
        _estimated_cost(), count("*").alias("line_count")
    )
    return skew_safe_join(df, costs, "receta_id").withColumns(
        {name: zeroifnull(name) for name in costs.columns[1:]}
    )


def calculate_recipe_margins(recipes: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Calculate each active recipe's margin over ingredient cost, as an amount and as a percentage of price."""
    margins = add_recipe_costs(get_active_recipes(recipes), recipe_lines).withColumn(
        "margen", expr("precio_base - costo_estimado")
    )
    return margins.withColumn(
        "porcentaje_margen", divide_to_cents(expr("margen * 100"), col("precio_base"))
    )


def build_recipe_catalog(recipes: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Return each active recipe with its cost and an ``ingredientes`` array of its lines, sorted by name."""
    line_struct = struct(
        "ingrediente_id",
        col("ingrediente").alias("nombre"),
        "cantidad_requerida",
        "unidad_medida",
        "costo_unitario",
    )
    sorted_lines = sort_array(
        collect_list(
            struct(
                fold_case_and_accents("ingrediente"),
                "line_id",
                line_struct.alias("line"),
            )
        )
    )
    recipe_details = recipe_lines.groupBy("receta_id").agg(
        sorted_lines["line"].alias("ingredientes"), _estimated_cost()
    )
    return skew_safe_join(
        get_active_recipes(recipes), recipe_details, "receta_id"
    ).withColumns(
        {
            "ingredientes": coalesce("ingredientes", array()),
            "costo_estimado": zeroifnull("costo_estimado"),
        }
    )


def sort_by_catalog_order(recipes: DataFrame) -> DataFrame:
    """Sort recipes by type, then size."""
    return recipes.orderBy(*_catalog_sort_keys())


def calculate_recipe_availability(
    recipes: DataFrame, recipe_lines: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return the availability, cost and missing ingredients for one pizza of each active recipe.

    Each recipe is checked independently against the full stock. A recipe with no lines is available at zero cost.
    """
    shortage_label = expr(
        "IF(cantidad_requerida > balance, concat_ws(' ', ingrediente, cantidad_requerida, unidad_medida), NULL)"
    )
    stock_checks = calculate_recipe_requirements(
        recipe_lines, compute_stock_on_hand(stock)
    ).groupBy("receta_id")
    stock_checks = stock_checks.agg(
        _estimated_cost(),
        ordered_string_agg(
            shortage_label, "; ", fold_case_and_accents("ingrediente"), "ingrediente_id"
        ).alias("missing"),
    )
    return skew_safe_join(
        get_active_recipes(recipes), stock_checks, "receta_id"
    ).selectExpr(
        "receta_id",
        "nombre",
        "tipo_pizza",
        "tamano",
        "precio_base",
        "coalesce(costo_estimado, 0) AS costo_estimado",
        "coalesce(missing, '') = '' AS disponible",
        "coalesce(missing, '') AS ingredientes_faltantes",
    )


def summarize_availability(availability: DataFrame) -> DataFrame:
    """Return a single row with the total, available and unavailable recipe counts."""
    return availability.selectExpr(
        "count(*) AS total_recetas",
        "count_if(disponible) AS disponibles",
        "count_if(NOT disponible) AS no_disponibles",
    )


def build_available_menu(availability: DataFrame) -> DataFrame:
    """Return the first available recipe in catalog order for each ``tipo`` and ``tamano``.

    A missing type falls back to the second word of the recipe name, as in "Pizza Hawaiana grande".
    """
    pizza_type = default_if_empty(
        "tipo_pizza", default_if_empty(get(split("nombre", " "), 1), "Desconocido")
    )
    candidates = availability.filter("disponible").select(
        pizza_type.alias("tipo"),
        default_if_empty("tamano", "MEDIANA").alias("tamano"),
        struct(*_catalog_sort_keys(), "nombre", "precio_base").alias("recipe"),
    )
    menu = candidates.groupBy("tipo", "tamano").agg(F.min("recipe").alias("recipe"))
    return menu.select(
        "tipo", "tamano", "recipe.receta_id", "recipe.nombre", "recipe.precio_base"
    )


def check_recipe_stock(
    requests: DataFrame, recipes: DataFrame, recipe_lines: DataFrame, stock: DataFrame
) -> DataFrame:
    """Check whether stock covers each request. No stock is deducted, so duplicate requests are evaluated once."""
    active_recipe_ids = get_active_recipes(recipes).select("receta_id")
    validated = materialize(
        check_references(
            validate_stock_checks(requests), active_recipe_ids, "receta_id"
        )
    )
    join_keys = ["receta_id", "cantidad"]
    insufficient_ingredient_id = expr(
        "IF(cantidad * cantidad_requerida > balance, CAST(ingrediente_id AS STRING), NULL)"
    )
    stock_checks = (
        skew_safe_join(
            filter_accepted(validated).select(join_keys).distinct(),
            calculate_recipe_requirements(recipe_lines, compute_stock_on_hand(stock)),
            "receta_id",
        )
        .groupBy(join_keys)
        .agg(
            count("ingrediente_id").alias("checked"),
            ordered_string_agg(insufficient_ingredient_id, ",", "ingrediente_id").alias(
                "short_ids"
            ),
        )
        .withColumn("stock_suficiente", expr("short_ids = ''"))
    )
    return skew_safe_join(
        nullify_if_rejected(validated, "cantidad"), stock_checks, join_keys
    )


def add_search_columns(recipes: DataFrame) -> DataFrame:
    """Add the searchable ``text`` column and the ``rank`` used to break ties between matches."""
    return recipes.withColumns(
        {"text": lower("nombre"), "rank": struct(*_catalog_sort_keys(), "nombre")}
    )


def build_name_index(recipes: DataFrame) -> DataFrame:
    """Build the index of active recipe names used by :func:`match_recipe_name`."""
    return index_texts(add_search_columns(get_active_recipes(recipes)))


def match_recipe_name(df: DataFrame, term: Column, name_index: DataFrame) -> DataFrame:
    """Add ``match``: the id and name of the first recipe whose name contains ``term`` (case-insensitive), or null."""
    queries = df.withColumn("term", lower(term))
    best_matches = best_in_index(queries, name_index)
    best_matches = best_matches.selectExpr(
        "term", "struct(rank.receta_id, rank.nombre) AS match"
    )
    return skew_safe_join(queries, best_matches, "term").drop("term")


def match_recipe_type_size(
    df: DataFrame, recipes: DataFrame, recipe_lines: DataFrame
) -> DataFrame:
    """Add the id, price and cost of the oldest active recipe matching each row's type and size (case-insensitive)."""
    join_keys = {
        "_type": null_if_empty(lower("tipo_pizza")),
        "_size": null_if_empty(upper("tamano")),
    }
    oldest_recipes = (
        get_active_recipes(recipes).withColumns(join_keys).groupBy(*join_keys)
    )
    oldest_recipes = oldest_recipes.agg(
        F.min("receta_id").alias("receta_id"),
        min_by("precio_base", "receta_id").alias("precio_base"),
    )
    return skew_safe_join(
        df.withColumns(join_keys),
        add_recipe_costs(oldest_recipes, recipe_lines),
        list(join_keys),
    ).drop(*join_keys)


def calculate_menu_profit(
    orders: DataFrame, recipes: DataFrame, recipe_lines: DataFrame
) -> DataFrame:
    """Rank recipes by the gross profit of their orders at current costs, with the cumulative share of total profit."""
    recipe_sales = (
        orders.filter("estado <> 'cancelado'")
        .groupBy("receta_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
        .join(recipes.selectExpr("id AS receta_id"), "receta_id", "left_semi")
    )
    profitability = add_recipe_costs(recipe_sales, recipe_lines).withColumn(
        "cost", expr("units * costo_estimado")
    )
    profitability = materialize(
        profitability.withColumn("profit", expr("revenue - cost"))
    )
    ranked = running(
        profitability,
        [],
        [desc("profit"), "receta_id"],
        position=total(lit(1)),
        so_far=total("profit"),
    )
    total_profit = profitability.agg(F.sum("profit").cast("double")).scalar()
    return ranked.withColumn(
        "cumulative_share", try_divide(col("so_far").cast("double"), total_profit)
    )

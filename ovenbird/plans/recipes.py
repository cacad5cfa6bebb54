"""Recipe and menu reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ovenbird.operators import recipes
from ovenbird.operators.verdicts import body_field, with_parsed_body
from ovenbird.plans.common import load_active_recipe_lines, load_requests, format_report
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, replace


def load_recipe_availability(snapshot: Snapshot) -> DataFrame:
    """Return whether each active recipe can be made from the snapshot's stock."""
    return recipes.calculate_recipe_availability(
        snapshot["recetas"], load_active_recipe_lines(snapshot), snapshot["stock"]
    )


def recipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill of materials: recipe lines for active ingredients, with name, unit and unit cost."""
    lines = load_active_recipe_lines(Snapshot.open(spark, data_dir))
    detail_columns = (
        "ingrediente",
        "cantidad_requerida",
        "unidad_medida",
        "costo_unitario",
    )
    return format_report(
        lines, "line_id", "receta_id", "ingrediente_id", *detail_columns
    )


def recipe_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish active recipes to ``recipe_documents`` as nested JSON and return them with ingredients as text."""
    snapshot = Snapshot.open(spark, data_dir)
    documents = materialize(
        recipes.build_recipe_catalog(
            snapshot["recetas"], load_active_recipe_lines(snapshot)
        )
    )
    snapshot.publish(
        out_dir,
        "recipe_catalog",
        {
            "recipe_documents": replace(
                recipes.sort_by_catalog_order(documents), format="json"
            )
        },
    )
    format_line_expr = "line -> concat_ws(' ', line.nombre, line.cantidad_requerida, line.unidad_medida)"
    return format_report(
        documents,
        *(
            "receta_id",
            "nombre",
            "tipo_pizza",
            "tamano",
            "precio_base",
            "tolerancia_merma",
        ),
        "CAST(size(ingredientes) AS BIGINT) AS line_count",
        f"array_join(transform(ingredientes, {format_line_expr}), '; ') AS ingredientes",
        "costo_estimado",
    )


def recipe_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and margin of each active recipe."""
    snapshot = Snapshot.open(spark, data_dir)
    margins = recipes.calculate_recipe_margins(
        snapshot["recetas"], load_active_recipe_lines(snapshot)
    )
    return format_report(
        margins,
        "receta_id",
        "nombre",
        "precio_base",
        "costo_estimado",
        "margen",
        "porcentaje_margen",
    )


def recipe_availability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return availability and shortages per active recipe, and publish the counts as ``availability_summary``."""
    snapshot = Snapshot.open(spark, data_dir)
    availability = materialize(load_recipe_availability(snapshot))
    snapshot.publish(
        out_dir,
        "recipe_availability",
        {"availability_summary": replace(recipes.summarize_availability(availability))},
    )
    return format_report(availability)


def availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available and unavailable active recipes."""
    return recipes.summarize_availability(
        load_recipe_availability(Snapshot.open(spark, data_dir))
    )


def available_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current menu, with one available recipe per type and size."""
    return format_report(
        recipes.build_available_menu(
            load_recipe_availability(Snapshot.open(spark, data_dir))
        )
    )


def check_recipe_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether stock covers each requested recipe and quantity, and list any ingredient shortages."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_requests(snapshot, "recipe.check")
    results = recipes.check_recipe_stock(
        requests,
        snapshot["recetas"],
        load_active_recipe_lines(snapshot),
        snapshot["stock"],
    )
    return format_report(
        results,
        "seq",
        "outcome",
        "cantidad",
        "checked",
        "short_ids",
        "stock_suficiente",
    )


def match_recipe_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search term to the first active recipe whose name contains it."""
    snapshot = Snapshot.open(spark, data_dir)
    searches = with_parsed_body(load_requests(snapshot, "recipe.search")).select(
        "seq", body_field("nombre").alias("text")
    )
    matched = recipes.match_recipe_name(
        materialize(searches),
        col("text"),
        recipes.build_name_index(snapshot["recetas"]),
    )
    return format_report(matched, "seq", "match.*")


def match_recipe_type_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested type and size to a recipe, with its price and current cost."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = with_parsed_body(load_requests(snapshot, "recipe.by_type"))
    requests = requests.select(
        "seq",
        body_field("tipo_pizza").alias("tipo_pizza"),
        body_field("tamano").alias("tamano"),
    )
    matched = recipes.match_recipe_type_size(
        requests, snapshot["recetas"], load_active_recipe_lines(snapshot)
    )
    return format_report(
        matched, "seq", "receta_id", "precio_base", "costo_estimado AS costo_actual"
    )


def menu_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recipes by the gross profit of their orders at current ingredient costs."""
    snapshot = Snapshot.open(spark, data_dir)
    ranked = recipes.calculate_menu_profit(
        snapshot["ordenes"], snapshot["recetas"], load_active_recipe_lines(snapshot)
    )
    return format_report(
        ranked,
        "receta_id",
        "units",
        "revenue",
        "cost",
        "profit",
        "position",
        "cumulative_share",
    )

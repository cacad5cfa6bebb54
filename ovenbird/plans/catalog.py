"""Jobs that maintain the catalog of ingredients and recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ovenbird.operators import catalog_changes
from ovenbird.operators.verdicts import nullify_if_rejected
from ovenbird.plans.common import commit, load_pending_requests, format_report
from ovenbird.schemas import LEDGER
from ovenbird.sources.snapshots import Snapshot, append, replace


def create_ingredients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert requested ingredients into the catalog, rejecting invalid requests and duplicate names."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "ingredient.create")
    verdicts, new_ingredients = catalog_changes.create_ingredients(
        requests, snapshot["ingredientes"]
    )
    commit(
        snapshot,
        out_dir,
        "create_ingredients",
        requests,
        verdicts,
        {"ingredientes": append(new_ingredients)},
    )
    ingredient_cols = ("id", "nombre", "costo_unitario")
    return format_report(
        nullify_if_rejected(verdicts, *ingredient_cols, "ts"),
        "seq",
        "outcome",
        *ingredient_cols,
        "ts AS fecha_creacion",
    )


def update_ingredients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite active ingredients with their latest accepted update, keeping names unique."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "ingredient.update")
    verdicts, ingredients = catalog_changes.update_ingredients(
        requests, snapshot["ingredientes"]
    )
    commit(
        snapshot,
        out_dir,
        "update_ingredients",
        requests,
        verdicts,
        {"ingredientes": replace(ingredients)},
    )
    return format_report(
        ingredients, "id", *catalog_changes.INGREDIENT_FIELDS, "activo", "last_seq"
    )


def save_recipes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert and update nested recipes, fully replacing their lines, and report every recipe."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "recipe.create", "recipe.update")
    verdicts, recipes, lines = catalog_changes.save_recipes(
        requests,
        snapshot["recetas"],
        snapshot["receta_ingredientes"],
        snapshot["ingredientes"],
    )
    writes = {"recetas": replace(recipes), "receta_ingredientes": replace(lines)}
    saved_lines = commit(snapshot, out_dir, "save_recipes", requests, verdicts, writes)[
        "receta_ingredientes"
    ]
    totals = saved_lines.groupBy(col("receta_id").alias("id"))
    totals = totals.agg(
        count("*").alias("lines"), F.sum("cantidad_requerida").alias("quantity")
    )
    return format_report(
        recipes.join(totals, "id", "left"),
        *("id", *catalog_changes.RECIPE_FIELDS, "activa"),
        *(
            "coalesce(lines, 0) AS line_count",
            "coalesce(quantity, 0) AS line_total",
            "last_seq",
        ),
    )


def retire_catalog_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete requested recipes and ingredients. Ingredients must have no stock and be in no active recipe."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "recipe.delete", "ingredient.delete")
    verdicts, recipes, ingredients = catalog_changes.retire_catalog_entries(
        requests,
        snapshot["recetas"],
        snapshot["receta_ingredientes"],
        snapshot["ingredientes"],
        snapshot["stock"],
    )
    writes = {"recetas": replace(recipes), "ingredientes": replace(ingredients)}
    commit(snapshot, out_dir, "retire_catalog_entries", requests, verdicts, writes)
    return format_report(verdicts, "seq", "operacion", "id AS target_id", "outcome")


def purge_retired_ingredients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hard-delete retired ingredients and their purchase orders, unless referenced by a lot, recipe or ledger entry."""
    snapshot = Snapshot.open(spark, data_dir)
    referencing_tables = [
        snapshot["stock"],
        snapshot["receta_ingredientes"],
        snapshot[LEDGER],
    ]
    result = catalog_changes.purge_retired_ingredients(
        snapshot["ingredientes"], snapshot["pedidos"], referencing_tables
    )
    writes = {
        "ingredientes": replace(result.ingredients),
        "pedidos": replace(result.purchases),
    }
    snapshot.publish(out_dir, "purge_retired_ingredients", writes)
    return result.outcomes

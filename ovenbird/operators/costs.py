"""Ingredient cost history, based on event time (when a request was sent) rather than arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from ovenbird.operators.inventory import select_ingredient_columns
from ovenbird.operators.running import running_max, running_min, running


def get_cost_changes(edits: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return each ingredient's stored cost, with a null ``valid_from``, and the later costs set by valid edits."""
    cost_updates = (
        edits.groupBy("ingrediente_id", col("ts").alias("valid_from"))
        .agg(
            F.max("seq").alias("cost_seq"),
            max_by("costo_unitario", "seq").alias("costo_unitario"),
        )
        .join(select_ingredient_columns(ingredients), "ingrediente_id", "left_semi")
    )
    return cost_updates.unionByName(
        select_ingredient_columns(ingredients, "costo_unitario"),
        allowMissingColumns=True,
    )


def cost_history(changes: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next change's time or null, so that an ingredient's periods have no gaps or overlaps."""
    return running(
        changes,
        ["ingrediente_id"],
        [desc("valid_from")],
        valid_to=running_min("valid_from").before(),
    )


def value_issues(issues: DataFrame, changes: DataFrame) -> DataFrame:
    """Value the stock issues of existing ingredients at the cost in effect at their ``ts``.

    This as-of join unions both sides into one timeline and forward-fills the latest cost.
    """
    costs = changes.selectExpr(
        "ingrediente_id",
        "valid_from AS ts",
        "struct(valid_from, cost_seq, costo_unitario) AS cost",
    )
    timeline = costs.unionByName(
        issues.select("ingrediente_id", "ts", "seq", "cantidad"),
        allowMissingColumns=True,
    )
    filled_timeline = running(
        timeline, ["ingrediente_id"], ["ts", "seq"], cost=running_max("cost")
    )
    return filled_timeline.filter("seq IS NOT NULL AND cost IS NOT NULL").selectExpr(
        "seq",
        "ingrediente_id",
        "cost.cost_seq",
        "cost.costo_unitario",
        "cost.costo_unitario * cantidad AS value",
    )

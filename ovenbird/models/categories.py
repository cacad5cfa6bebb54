"""Product category prediction from topping lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    log,
    log1p,
    size,
)

from ovenbird.functions.text import parse_comma_list, null_if_empty, trim_lower
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize

# Hold out a product for testing if the string length of its topping list is a multiple of this value, so that
# identical lists end up in the same split.
HOLD_OUT_EVERY = 5


def build_product_profiles(export: DataFrame) -> DataFrame:
    """Return each product's most frequent category (``label``) and topping ``list``, and its data split (``role``)."""
    variants = (
        export.filter("pizza_name <> ''")
        .groupBy("pizza_name", "pizza_category", "pizza_ingredients")
        .count()
    )
    value_counts = (
        variants.withColumns(
            {
                "label": null_if_empty(trim_lower("pizza_category")),
                "list": col("pizza_ingredients"),
            }
        )
        .unpivot(["pizza_name", "count"], ["label", "list"], "trait", "value")
        .filter("value IS NOT NULL OR trait = 'label'")
        .groupBy("pizza_name", "trait", "value")
        .agg(F.sum("count").alias("votes"))
    )
    mode_aggs = [
        expr(
            f"min(IF(trait = '{column}' AND value IS NOT NULL, struct(-votes, value), NULL)).value AS {column}"
        )
        for column in ("label", "list")
    ]
    split_expr = f"IF(label IS NULL, 'unlabelled', IF(length(list) % {HOLD_OUT_EVERY} = 0, 'test', 'train'))"
    return (
        value_counts.groupBy("pizza_name")
        .agg(*mode_aggs)
        .fillna("", ["list"])
        .withColumn("role", expr(split_expr))
    )


def impute_categories(export: DataFrame) -> DataFrame:
    """Predict every product's category from its toppings, using naive Bayes fitted on the training split.

    The model is a table of counts per topping and label, so even rare toppings stay in the vocabulary. Each product
    is scored only against labels that share a topping with it, falling back to the most frequent label if none does.
    """
    products = materialize(
        build_product_profiles(export).withColumn("toppings", parse_comma_list("list"))
    )
    train_df = products.filter("role = 'train'")
    topping_counts = (
        train_df.select("label", explode("toppings").alias("topping"))
        .groupBy("topping", "label")
        .count()
    )
    label_stats = train_df.groupBy("label").agg(
        count("*").alias("products"), F.sum(size("toppings")).alias("total")
    )
    vocab_size = topping_counts.agg(count_distinct("topping")).scalar()
    most_frequent_label = label_stats.agg(
        expr("min(struct(-products, label)).label")
    ).scalar()

    products_with_size = products.withColumn("size", size("toppings"))
    toppings = products_with_size.select(
        "pizza_name", "size", explode("toppings").alias("topping")
    )
    # Sum as decimals so that the prediction does not depend on row order.
    log_count_sum = F.sum(log1p("count").cast("decimal(18,12)")).alias("support")
    candidates = (
        skew_safe_join(toppings, topping_counts, "topping", "inner")
        .groupBy("pizza_name", "size", "label")
        .agg(log_count_sum)
    )
    log_likelihood = (
        log("products") + col("support") - col("size") * log(col("total") + vocab_size)
    )
    scored = skew_safe_join(candidates, label_stats, "label").withColumn(
        "likelihood", log_likelihood
    )
    best_labels = scored.groupBy("pizza_name").agg(
        expr("min(struct(-likelihood, label)).label AS winner")
    )
    predicted = coalesce("winner", most_frequent_label).alias("predicted")
    return products.join(best_labels, "pizza_name", "left").select(
        "pizza_name", "role", "label", predicted
    )

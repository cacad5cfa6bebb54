"""Pizza recommendations and customer segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    row_number,
)

from ovenbird.functions.dates import DateLike, date_literal, timestamp_literal
from ovenbird.operators.customers import purchases
from ovenbird.operators.joins import skew_safe_join, union_by_name
from ovenbird.session import run_concurrently
from ovenbird.sources.scratch import materialize

# Weight of the chain-wide popularity prior, as an equivalent number of the customer's own purchases.
POPULARITY_WEIGHT = 5

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def recommend_pizzas(orders: DataFrame, cutoff: DateLike, top_k: int = 3) -> DataFrame:
    """Recommend ``top_k`` pizzas to each customer seen before ``cutoff`` and flag the ones they later bought.

    Customer preferences are modeled as a multinomial with chain-wide sales as the prior. Pizzas a customer has never
    bought rank by popularity alone, so candidates can be limited to their past purchases and the best sellers.
    """
    is_holdout = col("created_at") >= timestamp_literal(cutoff)
    history = (
        purchases(orders)
        .filter("pizza_name IS NOT NULL")
        .groupBy("customer", "pizza_name")
    )
    history = materialize(
        history.agg(
            count_if(~is_holdout).alias("bought"), bool_or(is_holdout).alias("hit")
        )
    )
    train_df = history.filter("bought > 0")

    popularity = train_df.groupBy("pizza_name").agg(F.sum("bought").alias("sold"))
    best_sellers = (
        popularity.orderBy(desc("sold"), "pizza_name")
        .limit(top_k)
        .agg(collect_list("pizza_name"))
    )
    fallbacks = (
        train_df.select("customer")
        .distinct()
        .withColumn("names", best_sellers.scalar())
    )
    candidates = union_by_name(
        train_df,
        fallbacks.selectExpr("customer", "explode(names) AS pizza_name", "0 AS bought"),
    )
    candidates = candidates.groupBy("customer", "pizza_name").agg(
        F.sum("bought").alias("bought")
    )

    score = (
        col("bought")
        + POPULARITY_WEIGHT * col("sold") / train_df.agg(F.sum("bought")).scalar()
    )
    rank_window = Window.partitionBy("customer").orderBy(
        desc("score"), desc("sold"), "pizza_name"
    )
    return (
        skew_safe_join(candidates, popularity, "pizza_name")
        .withColumn("score", score)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
        .join(history.drop("bought"), ["customer", "pizza_name"], "left")
        .selectExpr("customer", "position", "pizza_name", "hit IS TRUE AS hit")
    )


def segment_customers(
    orders: DataFrame, as_of: DateLike, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-scaled, standardized recency, order count and spend (RFM)."""
    rfm_aggs = {
        "recency_days": datediff(date_literal(as_of), F.max("created_at").cast("date")),
        "orders": count_distinct("order_id"),
        "spend": F.sum("total_price"),
    }
    customers = materialize(
        purchases(orders)
        .groupBy("customer")
        .agg(*(expr.alias(name) for name, expr in rfm_aggs.items()))
    )
    log_features = {
        f"log_{name}": F.expr(f"log1p(greatest({name}, 0))") for name in rfm_aggs
    }
    if customers.select(*log_features.values()).distinct().limit(2).count() < 2:
        return customers.withColumn("segment", lit(0))

    features = VectorAssembler(
        inputCols=list(log_features), outputCol="point"
    ).transform(customers.withColumns(log_features))
    features = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    fit_tasks = {
        str(seed): partial(
            KMeans(
                k=num_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01
            ).fit,
            features,
        )
        for seed in SEEDS
    }
    best_model = min(
        run_concurrently(orders.sparkSession, fit_tasks).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).select(*customers.columns, "segment")

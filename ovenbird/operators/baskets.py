"""Market basket analysis of pizza orders. A basket is the set of product names (items) in one order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
    sort_array,
)

from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize

# Baskets with more items than this are probed or split into chunks instead of being expanded into all pairs at once.
BASKET_CHUNK_SIZE = 64


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per distinct order and product name."""
    return materialize(lines.select("order_id", "pizza_name").dropna().distinct())


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find item pairs that occur in at least ``min_baskets`` baskets, with their confidence and lift."""
    frequent_items = materialize(_find_frequent_items(basket_items, min_baskets))
    pairs = _count_pairs(
        skew_safe_join(basket_items, frequent_items, "pizza_name", "left_semi"),
        min_baskets,
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            frequent_items.toDF(f"pizza_{side}", f"baskets_{side}"),
            f"pizza_{side}",
        )
    return pairs.withColumn(
        "all_baskets", basket_items.agg(count_distinct("order_id")).scalar()
    ).selectExpr(
        "pizza_a",
        "pizza_b",
        "baskets",
        "baskets / baskets_a AS confidence_ab",
        "baskets / baskets_b AS confidence_ba",
        "(baskets / baskets_a) / (baskets_b / all_baskets) AS lift",
    )


def _find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    return (
        basket_items.groupBy("pizza_name")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _count_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Compute exact counts of frequent pairs using prefix filtering.

    A pair that occurs in ``min_baskets`` baskets still co-occurs at least once after each item is removed from its
    ``min_baskets - 1`` largest baskets. Those rows can therefore be excluded from candidate generation and probed only
    for pairs found elsewhere. An order containing every product then costs one lookup per candidate pair rather than
    generating a quadratic number of pairs.
    """
    large_baskets = (
        basket_items.groupBy("order_id")
        .agg(count("*").alias("size"))
        .filter(col("size") > BASKET_CHUNK_SIZE)
    )
    large_basket_items = materialize(
        skew_safe_join(basket_items, large_baskets, "order_id", "inner")
    )
    rank_window = Window.partitionBy("pizza_name").orderBy(desc("size"), "order_id")
    excluded_items = large_basket_items.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") < min_baskets)

    join_keys = ["order_id", "pizza_name"]
    prefix_items = basket_items.join(excluded_items, join_keys, "left_anti").join(
        large_basket_items, join_keys, "left"
    )
    candidate_pairs = materialize(_count_pairs_by_tile(prefix_items))

    excluded_orders = excluded_items.groupBy("pizza_name").agg(collect_list("order_id"))
    probes = candidate_pairs
    for side in "ab":
        probes = skew_safe_join(
            probes,
            excluded_orders.toDF(f"pizza_{side}", f"held_{side}"),
            f"pizza_{side}",
        )
    probes = probes.selectExpr(
        "pizza_a",
        "pizza_b",
        "explode(coalesce(array_union(held_a, held_b), held_a, held_b)) AS order_id",
    )
    for side in "ab":
        probes = probes.join(
            large_basket_items.toDF("order_id", f"pizza_{side}", "size"),
            ["order_id", f"pizza_{side}"],
            "left_semi",
        )

    partial_counts = candidate_pairs.unionByName(
        probes.selectExpr("pizza_a", "pizza_b", "1 AS baskets")
    )
    pair_counts = partial_counts.groupBy("pizza_a", "pizza_b").agg(
        F.sum("baskets").alias("baskets")
    )
    return pair_counts.filter(col("baskets") >= min_baskets)


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Count item pairs by tile. A tile is the cross product of a basket chunk with itself or with another chunk."""
    chunks = (
        basket_items.withColumn(
            "pieces", expr(f"ceil(coalesce(size, 1) / {BASKET_CHUNK_SIZE})")
        )
        .groupBy(
            "order_id", "pieces", expr("pmod(xxhash64(pizza_name), pieces) AS piece")
        )
        .agg(collect_list("pizza_name").alias("names"))
    )
    left_chunks = chunks.filter("piece < pieces - 1").selectExpr(
        "order_id",
        "piece AS low",
        "explode(sequence(piece + 1, pieces - 1)) AS high",
        "names",
    )
    right_chunks = chunks.filter("piece > 0").selectExpr(
        "order_id",
        "explode(sequence(0, piece - 1)) AS low",
        "piece AS high",
        "names AS partners",
    )
    cross_tiles = left_chunks.join(
        right_chunks, ["order_id", "low", "high"]
    ).selectExpr("names", "partners", "true AS across")
    tiles = (
        chunks.filter("size(names) > 1")
        .selectExpr("names", "names AS partners", "false AS across")
        .union(cross_tiles)
    )
    return (
        tiles.selectExpr("explode(names) AS name", "partners", "across")
        .selectExpr("name", "explode(partners) AS partner", "across")
        .filter("across OR name < partner")
        .groupBy(
            least("name", "partner").alias("pizza_a"),
            greatest("name", "partner").alias("pizza_b"),
        )
        .agg(count("*").alias("baskets"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int = 10, min_support: float = 0.001
) -> DataFrame:
    """Find all itemsets that meet ``min_baskets`` and ``min_support``, each as a sorted ``names`` array.

    Itemsets grow by one item per iteration. Each row pairs a frequent ``prefix`` with the ``tail`` of items that
    follow it in a basket. Identical rows are merged into one with a ``weight``, and tails are pruned to the items that
    extend the prefix to a frequent itemset. ``min_support`` bounds the number of frequent items, and so the length of
    any tail.
    """
    num_baskets = basket_items.select("order_id").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    frequent_items = materialize(_find_frequent_items(basket_items, threshold))
    itemsets_by_size = [
        frequent_items.select(array("pizza_name").alias("names"), "baskets")
    ]

    tails = (
        skew_safe_join(basket_items, frequent_items, "pizza_name", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("pizza_name")).alias("tail"))
        .selectExpr("CAST(array() AS ARRAY<STRING>) AS prefix", "tail", "1 AS weight")
    )
    while True:
        projected_baskets = materialize(
            tails.filter("size(tail) > 1")
            .withColumn("place", expr("explode(sequence(1, size(tail) - 1))"))
            .selectExpr(
                "concat(prefix, slice(tail, place, 1)) AS prefix",
                "slice(tail, place + 1, size(tail)) AS tail",
                "weight",
            )
            .groupBy("prefix", "tail")
            .agg(F.sum("weight").alias("weight"))
        )
        candidates = projected_baskets.withColumn("name", explode("tail"))
        counts = candidates.groupBy("prefix", "name").agg(
            F.sum("weight").alias("baskets")
        )
        frequent_itemsets = materialize(counts.filter(col("baskets") >= threshold))
        if frequent_itemsets.isEmpty():
            return reduce(DataFrame.unionByName, itemsets_by_size).withColumn(
                "support", col("baskets") / num_baskets
            )
        itemsets_by_size.append(
            frequent_itemsets.selectExpr(
                "concat(prefix, array(name)) AS names", "baskets"
            )
        )
        extensions = frequent_itemsets.groupBy("prefix").agg(
            collect_list("name").alias("extensions")
        )
        tails = skew_safe_join(
            projected_baskets, extensions, "prefix", "inner"
        ).withColumn("tail", array_intersect("tail", "extensions"))

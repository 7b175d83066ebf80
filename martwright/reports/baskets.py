"""Market basket analysis by category and by product."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, size, sort_array

from martwright.functions.ratios import ratio
from martwright.operators.components import connected_components
from martwright.operators.cooccurrence import (
    basket_pagerank,
    linked_items,
    partner_counts,
)
from martwright.operators.frames import scalar
from martwright.sources.scratch import materialize


def category_cross_sell(order_baskets: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each category pair that co-occurs in an order.

    Orders are first aggregated by category set. Pairs are generated from the distinct sets, whose
    count grows more slowly than the order count.
    """
    baskets = materialize(order_baskets.groupBy("basket").count())
    exploded = baskets.withColumn("category_a", explode("basket"))
    category_counts = exploded.groupBy("category_a").agg(F.sum("count").alias("with_a"))
    pair_candidates = F.filter("basket", lambda category: category > col("category_a"))
    pairs = (
        exploded.withColumn("category_b", explode(pair_candidates))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("orders"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "with_b"), "category_b")
        .withColumn("baskets", scalar(baskets, F.sum("count")).cast("double"))
    )
    product_of_marginals = col("with_a").cast("double") * col("with_b")
    return pairs.select(
        "category_a",
        "category_b",
        "orders",
        ratio("orders", "baskets").alias("support"),
        ratio("orders", "with_a").alias("confidence_a_to_b"),
        ratio("orders", "with_b").alias("confidence_b_to_a"),
        ratio(col("orders") * col("baskets"), product_of_marginals).alias("lift"),
    )


def frequent_category_sets(
    order_baskets: DataFrame, min_support: float = 0.002, min_orders: int = 3
) -> DataFrame:
    """Mine category itemsets of any size that meet both thresholds, using parallel FP-growth."""
    baskets = materialize(order_baskets.select("basket"))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count), 1)
    # FP-growth rounds fractional support up to a count; subtracting 0.5 makes the threshold exact.
    support_threshold = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").cast("long").alias("set_size"),
        col("freq").alias("orders"),
        ratio("freq", lit(basket_count)).alias("support"),
    )


def copurchase_groups(sold_units: DataFrame, min_orders: int = 2) -> DataFrame:
    """Group products into connected components, linking those frequently bought together."""
    graph = linked_items(_get_basket_items(sold_units), min_orders)
    return connected_components(graph.partners, "item", graph.edges).selectExpr(
        "item AS product_id",
        "component AS group_id",
        "component_size AS group_size",
        "partners AS links",
    )


def copurchase_rank(
    sold_units: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's weighted PageRank and neighbour count in the co-purchase graph."""
    basket_items = _get_basket_items(sold_units)
    scores = basket_pagerank(basket_items, iterations, damping)
    ranked = scores.join(partner_counts(basket_items, min_shared=1), "item")
    return ranked.selectExpr("item AS product_id", "partners AS neighbours", "score")


def _get_basket_items(sold_units: DataFrame) -> DataFrame:
    return materialize(
        sold_units.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )

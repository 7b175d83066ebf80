"""Product recommendations based on each customer's category affinity.

Most customers have a single purchase, which is too sparse for matrix factorisation. Instead, each
customer's category distribution is smoothed towards the market's, and a product's score is the
probability that it is their next purchase::

    (products bought in the category + PRIOR * category's market share) / (products bought + PRIOR)
        * product's share of its category

Within a category, and across all categories a customer has not bought from, scores follow
popularity. The exact top products therefore come from the top of a few popularity rankings,
identified by the ``shelf`` column: one per purchased category, plus a global ranking where
``shelf`` is null. This avoids a cross join between customers and the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    size,
    when,
)

from martwright.functions.rules import UNIQUE_CUSTOMER_KEY
from martwright.operators.frames import over_global_window, union_all
from martwright.operators.joins import try_broadcast, lookup_join
from martwright.operators.ranking import (
    RunningTotal,
    top_per_group,
    with_running_totals,
)
from martwright.sources.scratch import materialize

# Weight of the market-wide prior, expressed as an equivalent number of customer purchases.
PRIOR = 4.0

# Maximum number of products collected into one row per customer. Larger buyers use the bulk path.
_BASKET = 64
_CANDIDATES_PER_TASK = 1_000_000
_RANK_CHUNK_SIZE = 4096


def product_recommendations(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased products per customer in the ``history`` order lines."""
    purchases = materialize(
        history.select(UNIQUE_CUSTOMER_KEY, "product_id", "category").distinct()
    )
    rankings = materialize(_rank_products_by_popularity(purchases))
    bulk_buyers = materialize(
        purchases.groupBy(UNIQUE_CUSTOMER_KEY).count().filter(col("count") > _BASKET)
    )
    ordinary_purchases, bulk_purchases = (
        lookup_join(purchases, bulk_buyers, UNIQUE_CUSTOMER_KEY, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    # Each purchase yields candidates from at most two rankings. Spark cannot estimate this fan-out.
    num_partitions = purchases.count() * 2 * (k + 1) // _CANDIDATES_PER_TASK
    num_partitions = max(
        num_partitions, history.sparkSession.sparkContext.defaultParallelism
    )
    candidates = [
        _ordinary_candidates(
            ordinary_purchases.repartition(num_partitions, UNIQUE_CUSTOMER_KEY),
            rankings,
            k,
        )
    ]
    if not bulk_buyers.isEmpty():
        candidates.append(_bulk_candidates(bulk_purchases, rankings, k))
    sort_keys = [desc("score"), "product_id"]
    top_products = union_all(
        top_per_group(df, [UNIQUE_CUSTOMER_KEY], sort_keys, k) for df in candidates
    )
    return top_products.select(UNIQUE_CUSTOMER_KEY, "rank", "product_id", "score")


def _score() -> Column:
    """Score a candidate. If it is in both rankings, the category row has the full, higher score."""
    affinity = col("own_in_category") * col("category_share") + PRIOR * col(
        "market_share"
    )
    return affinity / (col("own") + PRIOR)


def _ordinary_candidates(
    purchases: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Score unpurchased products for non-bulk buyers.

    The top-ranked products are broadcast when possible to avoid shuffling the candidates.
    """
    ranking_key = col("shelf")
    max_rank = (
        when(isnull(ranking_key), col("own")).otherwise(col("own_in_category")) + k
    )
    candidate_ranks = (
        purchases.groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            count("*").alias("own"),
            collect_list("product_id").alias("owned"),
            collect_list("category").alias("categories"),
        )
        .withColumn("shelf", explode(array_append(array_distinct("categories"), None)))
        .withColumn(
            "own_in_category", size(F.filter("categories", lambda x: x == ranking_key))
        )
        .withColumn("place", explode(sequence(lit(1), max_rank)))
    )
    top_ranked = rankings.filter(col("place") <= _BASKET + k)
    # Spark underestimates the size of the exploded ranks and might broadcast them without a hint.
    top_ranked = try_broadcast(top_ranked) or top_ranked.hint("merge")
    return (
        lookup_join(
            candidate_ranks, top_ranked, ["shelf", "place"], "inner", nulls_match=True
        )
        .filter(~array_contains("owned", col("product_id")))
        .groupBy(UNIQUE_CUSTOMER_KEY, "product_id")
        .agg(F.max(_score()).alias("score"))
        .filter("score IS NOT NULL")
    )


def _bulk_candidates(purchases: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Score unpurchased products for buyers of any size, distributing the work across tasks."""
    # Use a left join so Spark cannot broadcast the exploded ranks, whose size it underestimates.
    candidates = lookup_join(
        _candidate_ranks(purchases, k), rankings, ["shelf", "place"], nulls_match=True
    )
    scored = union_all(
        [
            candidates.select(
                UNIQUE_CUSTOMER_KEY, "product_id", _score().alias("score")
            ),
            purchases.select(
                UNIQUE_CUSTOMER_KEY, "product_id", lit(True).alias("owned")
            ),
        ]
    )
    return (
        scored.groupBy(UNIQUE_CUSTOMER_KEY, "product_id")
        .agg(F.max("score").alias("score"), count("owned").alias("owned"))
        .filter("owned = 0 AND score IS NOT NULL")
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and purchase share, globally and in its category."""
    product_counts = materialize(purchases.groupBy("product_id", "category").count())
    purchase_count = F.sum("count")
    totals = product_counts.groupBy("category").agg(
        purchase_count.alias("in_category"),
        over_global_window(F.sum(purchase_count)).alias("in_market"),
    )
    ranked = with_running_totals(
        product_counts,
        [desc("count"), "product_id"],
        {
            "overall": RunningTotal(lit(1)),
            "within": RunningTotal(lit(1), ("category",)),
        },
    )
    return lookup_join(ranked, totals, "category").selectExpr(
        "product_id",
        "count / in_category AS category_share",
        "count / in_market AS market_share",
        "stack(2, category, within, NULL, overall) AS (shelf, place)",
    )


def _candidate_ranks(purchases: DataFrame, k: int) -> DataFrame:
    """Generate ranks per customer and ranking: the top ``k``, plus one per product bought in it."""
    purchase_counts = (
        purchases.select(
            UNIQUE_CUSTOMER_KEY, explode(array("category", lit(None))).alias("shelf")
        )
        .groupBy(UNIQUE_CUSTOMER_KEY, "shelf")
        .count()
        .select(
            UNIQUE_CUSTOMER_KEY,
            "shelf",
            when(isnull("shelf"), 0).otherwise(col("count")).alias("own_in_category"),
            F.max("count").over(Window.partitionBy(UNIQUE_CUSTOMER_KEY)).alias("own"),
            (col("count") + k).alias("depth"),
        )
    )
    # Resellers have large rank ranges, so repartition the ranges in chunks to avoid skew.
    chunks = purchase_counts.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANK_CHUNK_SIZE)))
    ).repartition(UNIQUE_CUSTOMER_KEY, "start")
    chunk_end = least("depth", col("start") + _RANK_CHUNK_SIZE - 1)
    return chunks.withColumn("place", explode(sequence("start", chunk_end)))

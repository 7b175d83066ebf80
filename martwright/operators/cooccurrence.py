"""Exact item co-occurrence without enumerating the pairs in very large baskets.

A basket of k items yields k² pairs, so a single bulk order can dominate the cost. These
functions take ``basket_items``, a materialized table with one row per ``basket`` and ``item``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.operators.overlaps import build_overlap_edges
from martwright.operators.ranking import top_per_group
from martwright.sources.scratch import materialize

# Baskets up to this size are always expanded into pairs; the size bounds the pairs per item.
MAX_ORDINARY_BASKET_SIZE = 64
_BULK_PER_SIZE = 8
_STEPS_PER_PLAN = 5


class Links(NamedTuple):
    """A co-occurrence graph, where ``partners`` counts the items linked to each ``item``.

    ``edges`` (``a``, ``b``) preserves the connectivity of the full graph with far fewer rows.
    """

    partners: DataFrame
    edges: DataFrame


def linked_items(
    basket_items: DataFrame,
    min_shared: int,
    size_threshold: int = MAX_ORDINARY_BASKET_SIZE,
) -> Links:
    """Link every pair of items that share at least ``min_shared`` baskets.

    Bulk baskets are compared in tiles that emit only counts and spanning edges. The remaining
    baskets are expanded into pairs, which add the links not established by bulk baskets alone.
    """
    link_records = materialize(
        _compute_link_records(basket_items, min_shared, size_threshold)
    )
    return Links(
        _sum_partner_counts(link_records),
        link_records.filter("a <> b").select("a", "b"),
    )


def partner_counts(
    basket_items: DataFrame,
    min_shared: int,
    size_threshold: int = MAX_ORDINARY_BASKET_SIZE,
) -> DataFrame:
    """Return only the ``partners`` of :func:`linked_items`, without materializing the links."""
    return _sum_partner_counts(
        _compute_link_records(basket_items, min_shared, size_threshold)
    )


def basket_pagerank(basket_items: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each co-occurring ``item``, weighted by shared baskets.

    Item pairs are never generated. Each iteration sums score contributions per basket and sends
    each item the contributions of the others, so the cost is linear in the number of input rows.
    """
    # Iterations join on numeric IDs. Materialize them immediately so retries cannot change them.
    surrogate_id = monotonically_increasing_id()
    baskets = materialize(
        _basket_sizes(basket_items).filter("size > 1").withColumn("pool", surrogate_id)
    )
    memberships = lookup_join(basket_items, baskets, "basket", "inner")
    items = materialize(
        memberships.groupBy("item")
        .agg(F.sum(col("size") - 1).alias("strength"), F.count("*").alias("baskets"))
        .withColumn("node", surrogate_id)
    )
    # Basket totals include the item's own contribution. A synthetic basket per item, weighted by
    # its negated basket count, cancels that contribution without a second scan of the scores.
    basket_edges = lookup_join(memberships, items, "item").selectExpr(
        "node", "strength", "pool", "1L AS draws"
    )
    correction_edges = items.selectExpr(
        "node", "strength", "-node - 1 AS pool", "-baskets AS draws"
    )
    edges = materialize(basket_edges.unionByName(correction_edges))

    num_items = max(items.count(), 1)
    scores = items.select("node", lit(1 / num_items).alias("score"))
    contribution_sum = F.sum(col("score") / col("strength")).alias("level")
    updated_score = (1 - damping) / num_items + damping * F.sum(
        col("draws") * col("level")
    )
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        basket_totals = (
            lookup_join(edges, scores, "node").groupBy("pool").agg(contribution_sum)
        )
        scores = (
            lookup_join(edges, basket_totals, "pool")
            .groupBy("node")
            .agg(updated_score.alias("score"))
        )
    return scores.join(items, "node").select("item", "score")


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def _large_baskets(basket_items: DataFrame, size_threshold: int) -> DataFrame:
    """Return baskets above ``size_threshold``, with a 128-bit ``fingerprint`` of their items."""
    hashes = [bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)]
    return materialize(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"), array(*hashes).alias("fingerprint"))
        .filter(col("size") > size_threshold)
    )


def _compute_link_records(
    basket_items: DataFrame, min_shared: int, size_threshold: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with their partner count increments (``for_a``, ``for_b``)."""
    large_baskets = _large_baskets(basket_items, size_threshold)
    # Keep at most min_shared copies of identical baskets; further copies cannot add links.
    retained = materialize(
        top_per_group(large_baskets, ["size", "fingerprint"], ["basket"], min_shared)
    )
    if has_bulk := not retained.isEmpty():
        redundant = materialize(large_baskets.join(retained, "basket", "left_anti"))
        basket_items = lookup_join(
            lookup_join(basket_items, redundant, "basket", "left_anti"),
            _index_bulk_baskets(retained),
            "basket",
        )
    else:
        basket_items = basket_items.withColumn("bulk", lit(None).cast("long"))
    items = materialize(
        basket_items.groupBy("item").agg(
            sort_array(collect_list("bulk")).alias("mask"),
            F.count("*").alias("baskets"),
        )
    )

    frequent_items = items.filter(items.baskets >= min_shared).selectExpr(
        "item", "size(mask) AS in_bulk"
    )
    non_bulk_items = lookup_join(
        basket_items.filter("bulk IS NULL"), frequent_items, "item", "inner"
    )
    pairs = _count_shared_baskets(
        non_bulk_items, struct("in_bulk", "item"), size_threshold
    ).selectExpr(
        "a.item AS a", "b.item AS b", "shared", "a.in_bulk > 0 AS both_in_bulk"
    )
    direct_links = pairs.filter(f"NOT both_in_bulk AND shared >= {min_shared}").select(
        "a", "b"
    )
    link_records = [items.selectExpr("item AS a", "item AS b", "0L AS for_a")]
    if has_bulk:
        masks = materialize(items.filter("size(mask) > 0").select("item", "mask"))
        # Join a's mask first: it is the shorter one, so a hot item's long mask is never shuffled.
        with_masks = lookup_join(
            pairs.filter("both_in_bulk"), masks.toDF("a", "of_a"), "a"
        )
        with_masks = lookup_join(with_masks, masks.toDF("b", "of_b"), "b")
        shortfall = min_shared - size(array_intersect("of_a", "of_b"))
        direct_links = direct_links.union(
            with_masks.filter(shortfall.between(1, col("shared"))).select("a", "b")
        )
        link_records.append(
            build_overlap_edges(masks, min_shared).withColumnRenamed(
                "partners", "for_a"
            )
        )
    return union_all(
        [*link_records, direct_links.selectExpr("*", "1L AS for_a", "1L AS for_b")]
    )


def _sum_partner_counts(link_records: DataFrame) -> DataFrame:
    increments = link_records.selectExpr(
        "stack(2, a, for_a, b, for_b) AS (item, partners)"
    )
    return increments.groupBy("item").agg(F.sum("partners").alias("partners"))


def _index_bulk_baskets(large_baskets: DataFrame) -> DataFrame:
    """Assign a ``bulk`` ID to large baskets that are cheaper to encode in masks than to expand.

    An item's mask lists its bulk baskets and should not be much longer than the partner list it
    replaces. Baskets are therefore selected largest first, with their count capped relative to
    their size.
    """
    size_histogram = large_baskets.groupBy(floor(log2("size"))).count().collect()
    min_exponent = max(size_histogram)[0] + 1
    cumulative_count = 0
    for exponent, count in sorted(size_histogram, reverse=True):
        cumulative_count += count
        if cumulative_count <= _BULK_PER_SIZE * 2**exponent:
            min_exponent = exponent
    bulk_baskets = large_baskets.filter(col("size") >= 2**min_exponent)
    return materialize(
        bulk_baskets.select("basket", monotonically_increasing_id().alias("bulk"))
    )


def _count_shared_baskets(
    basket_items: DataFrame, item_col: Column, tile_size: int
) -> DataFrame:
    """Count the ``shared`` baskets of each co-occurring pair ``a`` < ``b``.

    Baskets are split into tiles of about ``tile_size`` items, so none has to fit in one task.
    """
    num_tiles = ceil(col("size") / tile_size)
    tiles = materialize(
        lookup_join(
            basket_items,
            _basket_sizes(basket_items).filter("size > 1"),
            "basket",
            "inner",
        )
        .groupBy("basket", pmod(xxhash64(item_col), num_tiles).alias("tile"), "size")
        .agg(collect_list(item_col).alias("here"))
    )
    exploded = tiles.select(explode("here").alias("one"), col("here").alias("there"))
    same_tile_pairs = exploded.select("one", explode("there").alias("other")).filter(
        "one < other"
    )

    split_basket_tiles = tiles.filter(num_tiles > 1)
    preceding_tile = explode(sequence(lit(0), col("tile") - 1))
    cross_tile_pairs = (
        split_basket_tiles.filter("tile > 0")
        .select("basket", preceding_tile.alias("tile"), col("here").alias("there"))
        .join(split_basket_tiles, ["basket", "tile"])
        .select(explode("here").alias("one"), "there")
        .select("one", explode("there").alias("other"))
    )
    return (
        same_tile_pairs.unionByName(cross_tile_pairs)
        .groupBy(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .agg(F.count("*").alias("shared"))
    )

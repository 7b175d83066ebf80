"""Tests for co-occurrence, connected components and PageRank against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.components import connected_components
from martwright.operators.cooccurrence import (
    basket_pagerank,
    linked_items,
    partner_counts,
)
from martwright.sources.scratch import materialize
from tests.support import assert_rows, measured


def random_baskets(seed, count, items, largest):
    rng = random.Random(seed)
    # Basket and item IDs deliberately overlap to check that they are never conflated.
    item_ids = [str(n) for n in range(items)]
    return {str(n): rng.sample(item_ids, rng.randint(1, largest)) for n in range(count)}


def make_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return materialize(spark.createDataFrame(rows, "basket string, item string"))


def pair_weights(baskets):
    return Counter(
        pair for items in baskets.values() for pair in itertools.permutations(items, 2)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("min_shared", [1, 2, 3])
@pytest.mark.parametrize(
    "ordinary_size", [2, 9, 64], ids=["many bulk", "few bulk", "no bulk"]
)
def test_linked_items_match_brute_force(spark, monkeypatch, min_shared, ordinary_size):
    monkeypatch.setattr("martwright.operators.overlaps.TILE_CLASSES", 4)
    baskets = random_baskets(seed=min_shared, count=120, items=160, largest=11)
    baskets |= {f"copy {n}": baskets[str(n % 4)] for n in range(10)}
    items = {item for basket in baskets.values() for item in basket}
    edges = [
        pair for pair, weight in pair_weights(baskets).items() if weight >= min_shared
    ]
    degrees = Counter(a for a, _ in edges)
    components = reference_components(items, edges)

    links = linked_items(
        make_basket_items_df(spark, baskets), min_shared, ordinary_size
    )
    assert_rows(
        connected_components(links.partners, "item", links.edges),
        [
            (item, degrees[item], min(components[item]), len(components[item]))
            for item in items
        ],
    )


def test_large_baskets_scale_linearly_with_item_count(spark):
    size = 100_000
    basket_items_df = materialize(
        spark.range(size).selectExpr(
            "explode(array('x', 'y')) AS basket", "string(id) AS item"
        )
    )
    links = linked_items(basket_items_df, min_shared=2)
    assert links.partners.filter(col("partners") == size - 1).count() == size
    assert links.edges.count() <= size
    scores_df = basket_pagerank(basket_items_df, steps=2, damping=0.85)
    assert scores_df.agg(F.min("score"), F.max("score")).first() == pytest.approx(
        (1 / size,) * 2
    )


def test_duplicate_large_baskets_are_not_expanded_into_pairs(spark):
    basket_items_df = materialize(
        spark.range(400_000).selectExpr("id % 200 basket", "id div 200 item")
    )
    links = linked_items(basket_items_df, min_shared=2)
    assert_rows(links.partners, [(item, 1999) for item in range(2000)])
    assert links.edges.count() <= 2000


@pytest.mark.parametrize(("orders", "share"), [(20, 0.15), (100, 0.05)])
def test_partially_overlapping_bulk_orders_have_bounded_shuffle_and_writes(
    spark, orders, share
):
    incidence = np.random.default_rng(orders).random((4000, orders)) < share
    baskets = {str(n): map(str, np.flatnonzero(incidence[:, n])) for n in range(orders)}
    basket_items_df = make_basket_items_df(spark, baskets)
    cooccurrence = incidence.astype(np.float32) @ incidence.T
    np.fill_diagonal(cooccurrence, 0)
    with measured(spark) as sum_metric:
        counts_df = materialize(partner_counts(basket_items_df, 1))
        links = linked_items(basket_items_df, 2)
    for actual_df, min_shared in ((counts_df, 1), (links.partners, 2)):
        degrees = (cooccurrence >= min_shared).sum(axis=1)
        assert_rows(
            actual_df,
            [(str(n), degrees[n]) for n in np.flatnonzero(incidence.any(axis=1))],
        )
    assert np.count_nonzero(cooccurrence) / 2 > 80 * incidence.sum()
    assert 0 < sum_metric("number of output rows", "InsertInto") < 10 * incidence.sum()
    assert 0 < sum_metric("shuffle records written", "Exchange") < 15 * incidence.sum()


def test_long_chain_forms_single_component(spark):
    nodes_df = spark.range(302).toDF("node")
    edges_df = spark.range(300).selectExpr("id + 1 AS a", "id AS b")
    expected = [(node, 0, 301) for node in range(301)] + [(301, 301, 1)]
    assert_rows(connected_components(nodes_df, "node", edges_df), expected)


def test_pagerank_matches_reference_power_iteration(spark):
    baskets = random_baskets(seed=5, count=40, items=90, largest=6)
    weights = pair_weights(baskets)
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        previous = scores
        scores = dict.fromkeys(out_weights, 0.2 / len(out_weights))
        for (a, b), weight in weights.items():
            scores[b] += 0.8 * previous[a] * weight / out_weights[a]
    assert_rows(
        basket_pagerank(make_basket_items_df(spark, baskets), steps=7, damping=0.8),
        scores.items(),
    )


def test_large_graph_nodes_are_not_broadcast(spark):
    nodes_df = spark.range(30_000).toDF("node")
    edges_df = spark.range(0, 30_000, 2).selectExpr("id AS a", "id + 1 AS b")
    with measured(spark) as sum_metric:
        components_df = connected_components(nodes_df, "node", edges_df)
        assert (
            components_df.filter(
                "component = node - node % 2 AND component_size = 2"
            ).count()
            == 30_000
        )
    assert sum_metric("number of output rows", "BroadcastExchange") == 0

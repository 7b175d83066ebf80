"""Tests that check Spark's executed plans for the optimizations the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from martwright import Marketplace
from martwright.marts.orders import with_customer
from martwright.operators import joins
from martwright.operators.dedup import deduplicate
from martwright.operators.integrity import check_primary_key, with_violations
from martwright.operators.merge import replace_rows
from martwright.operators.ranking import top_per_group
from martwright.plans.load import (
    build_load_candidates,
    load_raw_layer,
    load_raw_layer_strict,
)
from martwright.reports.geography import load_zip_centroids
from martwright.reports.jobs.fulfilment import rating_by_delivery_time
from martwright.reports.jobs.geography import zip_centroids
from martwright.schema import ITEMS
from tests.support import assert_rows, executed_plan, measured, query, session_settings

# Scale down the thresholds so that Spark plans small test tables like very large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}
SIZE = 120_000


@pytest.fixture
def orders(spark):
    """Yield skewed orders in which one customer ID accounts for a third of the rows."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(SIZE, numPartitions=16).selectExpr(
            "md5(string(id)) AS order_id",
            "string(if(id % 3 = 0, 0, id)) AS customer_id",
        )


def test_join_to_deduplicated_table_splits_skewed_partition(spark, orders):
    staged_df = spark.range(SIZE).selectExpr(
        "string(id) AS customer_id", "'AA' AS customer_state"
    )
    joined_df = with_customer(orders, deduplicate(staged_df, ["customer_id"]))
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("order_id"), F.max("customer_state")
    )
    assert max(row[1] for row in partition_stats_df.collect()) < SIZE / 10
    # The skew join optimization still applies when the next step groups by the join key.
    grouped_df = joined_df.groupBy("customer_id").agg(
        F.max("order_id"), F.max("customer_state")
    )
    assert "skew=true" in executed_plan(grouped_df)


def test_enrich_uses_skew_join_for_large_batch(spark, orders):
    customers_df = spark.range(SIZE).selectExpr(
        "string(id) AS customer_id", "id AS number"
    )
    enriched_df = joins.enrich(orders, customers_df, "customer_id")
    assert "skew=true" in executed_plan(
        enriched_df.agg(F.max("order_id"), F.max("number"))
    )


@pytest.mark.parametrize(
    ("accounts", "is_filtered"), [(SIZE, False), (11 * SIZE, True)]
)
def test_large_batch_prefilters_only_much_larger_dimension(
    spark, orders, monkeypatch, accounts, is_filtered
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    customers_df = spark.range(accounts).selectExpr(
        "string(id) AS customer_id", "id AS number"
    )
    total_df = joins.enrich(orders, customers_df, "customer_id").agg(F.sum("number"))
    assert ("LeftSemi" in executed_plan(total_df)) == is_filtered
    assert_rows(total_df, [(sum(n for n in range(SIZE) if n % 3),)])


@pytest.mark.parametrize(("wanted", "is_broadcast"), [(100, True), (10_000, False)])
def test_semi_join_respects_broadcast_threshold(
    spark, orders, monkeypatch, wanted, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 100_000)
    keys_df = spark.range(wanted).selectExpr("md5(string(id)) AS order_id")
    matched_df = joins.semi_join(orders, keys_df, "order_id")
    assert ("BroadcastHashJoin" in executed_plan(matched_df)) == is_broadcast
    assert matched_df.count() == wanted


def test_deduplicate_partially_aggregates_before_single_shuffle(orders):
    _, before_shuffle = executed_plan(deduplicate(orders, ["customer_id"])).split(
        "Exchange"
    )
    assert "partial_min" in before_shuffle


def test_top_per_group_applies_group_limit_before_single_shuffle(orders):
    plan = executed_plan(top_per_group(orders, ["customer_id"], ["order_id"], 2))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_rating_report_prunes_review_text_columns(spark, sample):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(rating_by_delivery_time(spark, sample))
    assert (
        "ReadSchema: struct<review_id:string,order_id:string,review_score:int>" in plan
    )
    assert "review_comment" not in plan


def test_loaded_tables_are_shuffled_once_with_predicate_pushdown(spark, sample, target):
    load_raw_layer(spark, sample, target)
    market = Marketplace.open(spark, f"{target}/raw")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        plan = executed_plan(market.delivered_orders(amounts="reported"))
    # Three shuffles: orders, items, and payments combined with reviews.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["order_id"] * 3
    assert "EqualTo(order_status,delivered)" in plan


def test_merging_deduplicated_tables_reuses_partitioning(orders):
    target_df, updates_df = (
        deduplicate(df, ["order_id"]) for df in (orders, orders.sample(0.1, 1))
    )
    plan = executed_plan(replace_rows(target_df, updates_df, ["order_id"]))
    assert "Exchange hashpartitioning(order_id" in plan and "greatest" not in plan


def test_primary_key_check_compares_only_rows_with_duplicate_keys(spark, orders):
    with measured(spark) as sum_metric:
        assert check_primary_key(orders.union(orders.limit(5)), ["order_id"]).collect()
    assert (
        0
        < sum_metric(
            "shuffle records written", r"Exchange hashpartitioning.*customer_id"
        )
        <= 10
    )


def test_strict_load_deduplicates_once(spark, six_orders, target):
    with measured(spark) as sum_metric:
        assert load_raw_layer_strict(spark, six_orders, target).first().published
    assert (
        sum_metric(
            "number of output rows", r"Aggregate.*\[min\(struct\(_no_customer_id"
        )
        == 6
    )


def test_stored_centroids_are_reused_until_next_load(spark, messy, target):
    def uses_stored_centroids():
        files = load_zip_centroids(Marketplace.open(spark, target)).inputFiles()
        return "/analytics/tables/zip_centroids/" in files[0]

    load_raw_layer(spark, messy, target)
    zip_centroids(spark, target, target)
    assert uses_stored_centroids()
    load_raw_layer(spark, messy, target)
    assert not uses_stored_centroids()


@pytest.fixture(params=[True, False], ids=["few exceptions", "many exceptions"])
def few(request, spark, monkeypatch):
    """Treat every table as large and yield whether orphan or duplicate keys can be broadcast."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    if not request.param:
        monkeypatch.setattr(joins, "FEW_ROWS_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield request.param


def test_foreign_key_check_avoids_shuffling_full_rows(spark, messy, few):
    market = Marketplace.open(spark, messy)
    items_df = market.read(ITEMS)
    expected = with_violations(items_df, ITEMS, market.table).collect()
    assert any("orphan" in (row.reason or "") for row in expected)
    validated_df = with_violations(items_df, ITEMS, market.table, keys_from=items_df)
    assert_rows(validated_df, expected)
    assert ("Exchange hashpartitioning" not in executed_plan(validated_df)) == few


def test_load_compares_only_rows_with_duplicate_keys(spark, few):
    rows = [(f"o{n}", 1, "p1") for n in range(100)] + [(None, 1, "p1")] * 2
    duplicates = [("o0", 1, None), ("o0", 1, "p0")]
    staged_df = spark.createDataFrame(rows + duplicates, [*ITEMS.key, "product_id"])
    with measured(spark) as sum_metric:
        candidates = build_load_candidates(lambda table: staged_df, ITEMS).collect()
    assert_rows(candidates, [("o0", 1, "p0", 3), *((*row, 1) for row in rows[1:])])
    assert sum_metric("number of output rows", r"Aggregate.*\[min\(struct") == (
        1 if few else 100
    )


def test_large_table_load_matches_reference_query(spark, messy, few):
    assert_rows(load_raw_layer(spark, messy), query(messy, "load_raw_layer"))

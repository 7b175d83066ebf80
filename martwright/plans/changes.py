"""Batch jobs that apply the order change feed.

The first run of a job initializes its table from the exported orders. Later runs on the same target
apply the current contents of the feed and are idempotent, so records can safely be replayed.

If the target (or the source, when there is no target) is a loaded warehouse,
``insert_absent_orders`` and ``upsert_orders`` modify its raw orders instead and enforce their
constraints. ``changes`` is the folder containing the feed and defaults to the source.

The current orders are partitioned by purchase month. Most changes affect recent orders, so a merge
rewrites only a few partitions and leaves older ones untouched.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from martwright import layers
from martwright.functions.calendar import to_day
from martwright.functions.rules import PURCHASED_AT, is_delivered
from martwright.marts.marketplace import Marketplace
from martwright.marts.periods import daily_metrics
from martwright.operators.dedup import find_new_rows, deduplicate
from martwright.operators.frames import decimals_as_doubles, collect_distinct_values
from martwright.operators.joins import lookup_join, semi_join
from martwright.operators.merge import newer_images, replace_rows
from martwright.operators.series import find_consecutive_runs
from martwright.plans import edits
from martwright.schema import FEED_VERSION, ORDER_UPDATES, ORDERS, REVIEWS, Table
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.staging import read_staged
from martwright.sources.store import PARTITION_COLUMN, Transaction, open_layer

FIRST_SEEN_ORDERS = "orders_first_seen"
CURRENT_ORDERS = "orders_current"
_LAST_INSERTED = "orders_last_inserted"
_LAST_MERGED = "orders_last_merged"


@scratch_scope()
def insert_absent_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Insert the first record received for each new order. Existing rows are never updated."""
    # The feed's first column is its arrival sequence number, so the minimum row is the earliest.
    feed = edits.read_changes(spark, changes or source, ORDER_UPDATES)
    if raw_layer := edits.resolve_raw_layer(spark, source, target):
        with raw_layer.transaction() as raw_txn:
            first_records = deduplicate(feed, ORDERS.key).select(*ORDERS.columns)
            routed = edits.insert_rows(raw_txn, {ORDERS: first_records})[ORDERS]
            inserted = routed.filter(col(PARTITION_COLUMN) == ORDERS.name).select(
                "order_id"
            )
            inserted = raw_txn.replace(
                _LAST_INSERTED, inserted.withColumn("origin", lit("inserted"))
            )
            edits.reprocess_quarantined(raw_txn)
        return _join_labels(raw_txn.read(ORDERS.name), inserted, "origin", "existing")
    with open_layer(spark, target, layers.KEYED).transaction() as keyed_txn:
        if FIRST_SEEN_ORDERS not in keyed_txn:
            exported = Marketplace.open(spark, source).table(ORDERS)
            keyed_txn.replace(
                FIRST_SEEN_ORDERS, exported.withColumn("origin", lit("existing"))
            )
        new_orders = find_new_rows(feed, ORDERS.key, keyed_txn.read(FIRST_SEEN_ORDERS))
        keyed_txn.append(
            FIRST_SEEN_ORDERS,
            new_orders.select(*ORDERS.columns, lit("inserted").alias("origin")),
        )
    return keyed_txn.read(FIRST_SEEN_ORDERS)


@scratch_scope()
def upsert_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Upsert each order's latest version and return all orders with this run's ``merge_action``."""
    feed = edits.read_changes(spark, changes or source, ORDER_UPDATES)
    if raw_layer := edits.resolve_raw_layer(spark, source, target):
        with raw_layer.transaction() as raw_txn:
            applied = raw_txn.replace(_LAST_MERGED, edits.merge_orders(raw_txn, feed))
            edits.reprocess_quarantined(raw_txn)
        return _join_labels(
            raw_txn.read(ORDERS.name), applied, "merge_action", "unchanged"
        )
    with open_layer(spark, target, layers.KEYED).transaction() as keyed_txn:
        if CURRENT_ORDERS not in keyed_txn:
            _overwrite_month_partitions(
                keyed_txn, read_baseline_orders(Marketplace.open(spark, source))
            )
        applied = _merge_feed(keyed_txn, feed)
    return _join_labels(
        keyed_txn.read(CURRENT_ORDERS), applied, "merge_action", "unchanged"
    )


@scratch_scope()
def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each order's status history with validity intervals (SCD Type 2)."""
    updates = (
        read_staged(spark, source, ORDER_UPDATES)
        .filter(isnotnull("order_id"))
        .select("order_id", *FEED_VERSION, "order_status")
        .distinct()
    )
    runs = find_consecutive_runs(updates, "order_id", FEED_VERSION, "order_status")
    history = runs.withColumnsRenamed(
        {
            "run": "version",
            "start": "valid_from",
            "end": "valid_to",
            "length": "updates",
        }
    )
    return open_layer(spark, target, layers.KEYED).replace(
        "order_status_history", history
    )


@scratch_scope()
def refresh_daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily mart, recomputing only the dates affected by changed orders.

    The mart and its orders are committed atomically, so an interrupted run cannot leave them out of
    sync. ``refreshed`` flags the dates recomputed since the mart was first built.
    """
    market = Marketplace.open(spark, source)
    with open_layer(spark, target, layers.INCREMENTAL).transaction() as txn:
        if CURRENT_ORDERS not in txn:
            _overwrite_month_partitions(txn, read_baseline_orders(market))
            txn.replace("daily_metrics", _build_daily_metrics(market, refreshed=False))
        affected_dates = _get_affected_dates(
            _merge_feed(txn, read_staged(spark, source, ORDER_UPDATES))
        )

        month_orders = txn.read(
            CURRENT_ORDERS,
            collect_distinct_values(affected_dates, _month_partition("date")),
        )
        delivered_orders = month_orders.filter(is_delivered()).withColumn(
            "date", to_day(PURCHASED_AT)
        )
        affected_orders = lookup_join(
            delivered_orders, affected_dates, "date", "left_semi", nulls_match=True
        )
        recomputed = _build_daily_metrics(
            _filter_to_orders(market, materialize(affected_orders)), refreshed=True
        )
        unchanged = lookup_join(
            txn.read("daily_metrics"),
            affected_dates,
            "date",
            "left_anti",
            nulls_match=True,
        )
        mart = txn.replace("daily_metrics", unchanged.unionByName(recomputed))
    return decimals_as_doubles(mart)


def read_baseline_orders(market: Marketplace) -> DataFrame:
    """Read the exported orders with a null version, so that any change record supersedes them."""
    feed_schema = ORDER_UPDATES.struct
    null_versions = {
        name: lit(None).cast(feed_schema[name].dataType) for name in FEED_VERSION
    }
    return market.table(ORDERS).withColumns(null_versions)


def _join_labels(
    orders: DataFrame, labels: DataFrame, label_col: str, default: str
) -> DataFrame:
    joined = orders.join(labels.select("order_id", label_col), "order_id", "left")
    return joined.select(*ORDERS.columns, label_col).fillna(default, label_col)


def _merge_feed(txn: Transaction, feed: DataFrame) -> DataFrame:
    """Merge the feed into the current orders, and store and return the applied change records.

    The table tracks each row's version, so a late-arriving record cannot overwrite a newer one.
    """
    newer_records = newer_images(
        txn.read(CURRENT_ORDERS), feed, ORDERS.key, FEED_VERSION
    )
    applied = txn.replace(_LAST_MERGED, newer_records)
    matched = applied.filter(isnotnull("previous"))
    stale_partitions = collect_distinct_values(
        matched, _month_partition(f"previous.{PURCHASED_AT}")
    )
    stale_partitions += txn.fragmented(CURRENT_ORDERS)
    merged = replace_rows(
        txn.read(CURRENT_ORDERS, stale_partitions), applied, ORDERS.key
    )
    _overwrite_month_partitions(txn, merged, stale_partitions)
    return applied


def _month_partition(time_col: str) -> Column:
    return coalesce(trunc(to_day(time_col), "month").cast("string"), lit("undated"))


def _overwrite_month_partitions(
    txn: Transaction, orders: DataFrame, stale_partitions: Collection[str] = ()
) -> None:
    # Rebalance to avoid small files while still splitting a large month across tasks.
    by_month = orders.withColumn(PARTITION_COLUMN, _month_partition(PURCHASED_AT)).hint(
        "rebalance", PARTITION_COLUMN
    )
    txn.replace_parts(CURRENT_ORDERS, by_month, stale_partitions)


def _get_affected_dates(applied: DataFrame) -> DataFrame:
    """Return the distinct old and new purchase dates of changed orders, including null dates."""
    old_date = to_day(f"previous.{PURCHASED_AT}")
    new_date = to_day(PURCHASED_AT)
    dates = when(isnull("previous"), array(new_date)).otherwise(
        array(old_date, new_date)
    )
    changed = applied.filter(col("merge_action") != "unchanged")
    return materialize(changed.select(explode(dates).alias("date")).distinct())


def _build_daily_metrics(market: Marketplace, refreshed: bool) -> DataFrame:
    mart = daily_metrics(market.orders(amounts="reported"))
    return mart.withColumn("refreshed", lit(refreshed))


def _filter_to_orders(market: Marketplace, orders: DataFrame) -> Marketplace:
    """Return a view of only ``orders`` and their child rows, to avoid shuffling unrelated data."""

    def read_filtered(table: Table) -> DataFrame:
        if table == ORDERS:
            return orders
        child_rows = semi_join(market.read(table), orders, "order_id")
        if table == REVIEWS:
            # A review may have a duplicate on another order that sorts first, and deduplication
            # must still keep that row.
            return semi_join(market.read(table), child_rows, table.key)
        return child_rows

    return Marketplace(read_filtered)

"""Streaming jobs that process all available data and return the resulting live table.

Streamed tables are read from ``landing``, which defaults to the ``source`` folder that also holds
the static tables. Each job stores its tables and checkpoint in its own layer, so a later run on the
same target resumes where the last one stopped. For a long-running query, call the ``maintain_``
functions with an ``interval``; it sees the static tables as they were when it started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY
from martwright.marts.marketplace import Marketplace
from martwright.marts.orders import item_totals
from martwright.marts.products import product_categories
from martwright.operators.frames import decimals_as_doubles
from martwright.schema import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS, REVIEWS
from martwright.sources.scratch import materialize, materialize_all, scratch_scope
from martwright.sources.store import open_layer
from martwright.streaming import customers, items, orders, reviews
from martwright.streaming.batches import read_landing_stream

FILES_PER_BATCH = 1000


@scratch_scope()
def stream_daily_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update delivered orders and true GMV per day from the change feed."""
    store = open_layer(spark, target, layers.live_layer_name("daily_sales"))
    updates = read_landing_stream(
        spark, landing or source, ORDER_UPDATES, files_per_batch
    )
    totals = materialize(item_totals(Marketplace.open(spark, source).table(ITEMS)))
    orders.maintain_daily_sales(updates, totals, store).awaitTermination()
    return decimals_as_doubles(store.read(orders.DAILY_SALES).drop("priced"))


@scratch_scope()
def stream_order_funnel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the monthly funnel by applying the change feed to the exported orders."""
    store = open_layer(spark, target, layers.live_layer_name("order_funnel"))
    updates = read_landing_stream(
        spark, landing or source, ORDER_UPDATES, files_per_batch
    )
    base_orders = materialize(Marketplace.open(spark, source).table(ORDERS))
    orders.maintain_order_funnel(updates, base_orders, store).awaitTermination()
    return decimals_as_doubles(store.read(orders.ORDER_FUNNEL))


def stream_missed_promises(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the list of orders that missed their promised delivery time."""
    store = open_layer(spark, target, layers.live_layer_name("missed_promises"))
    updates = read_landing_stream(
        spark, landing or source, ORDER_UPDATES, files_per_batch
    )
    orders.maintain_missed_promises(updates, store).awaitTermination()
    alerts = store.read(orders.MISSED_PROMISES)
    return alerts.select(
        "order_id", "alert", "order_status", "promised_at", "days_late"
    )


def stream_load_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load order items incrementally, quarantining invalid rows and deduplicating by key."""
    store = open_layer(spark, target, layers.live_layer_name("order_items"))
    item_stream = read_landing_stream(spark, landing or source, ITEMS, files_per_batch)
    items.maintain_order_items(
        item_stream, Marketplace.open(spark, source).read, store
    ).awaitTermination()
    return store.read(ITEMS.name).select(*ITEMS.columns)


@scratch_scope()
def stream_category_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update weekly category sales from the order item stream."""
    store = open_layer(spark, target, layers.live_layer_name("category_sales"))
    item_stream = read_landing_stream(spark, landing or source, ITEMS, files_per_batch)
    market = Marketplace.open(spark, source)
    static_tables = materialize_all(
        market.delivered_orders(),
        product_categories(market.products_enriched("product_category_name")),
    )
    items.maintain_category_sales(item_stream, *static_tables, store).awaitTermination()
    return decimals_as_doubles(store.read(items.CATEGORY_SALES).drop("priced"))


@scratch_scope()
def stream_customer_cohorts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each unique customer's cohort, last purchase, order count and true spend."""
    store = open_layer(spark, target, layers.live_layer_name("customer_cohorts"))
    order_stream = read_landing_stream(
        spark, landing or source, ORDERS, files_per_batch
    )
    market = Marketplace.open(spark, source)
    static_tables = materialize_all(
        market.table(CUSTOMERS, UNIQUE_CUSTOMER_KEY), item_totals(market.table(ITEMS))
    )
    customers.maintain_customer_cohorts(
        order_stream, *static_tables, store
    ).awaitTermination()
    return decimals_as_doubles(customers.read_current_cohorts(store.snapshot()))


def stream_rolling_nps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the rolling four-week rating and net promoter score from the review stream."""
    store = open_layer(spark, target, layers.live_layer_name("rolling_nps"))
    review_stream = read_landing_stream(
        spark, landing or source, REVIEWS, files_per_batch
    )
    reviews.maintain_rolling_nps(review_stream, store).awaitTermination()
    return store.read(reviews.ROLLING_NPS).drop("points")


def stream_late_delivery_reviews(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match late deliveries with negative reviews as both arrive, so that support can follow up."""
    store = open_layer(spark, target, layers.live_layer_name("late_delivery_reviews"))
    updates = read_landing_stream(
        spark, landing or source, ORDER_UPDATES, files_per_batch
    )
    review_stream = read_landing_stream(
        spark, landing or source, REVIEWS, files_per_batch
    )
    reviews.maintain_late_delivery_reviews(
        updates, review_stream, store
    ).awaitTermination()
    return store.read(reviews.LATE_DELIVERY_REVIEWS)

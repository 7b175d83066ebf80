"""Live tables maintained from the order change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.calendar import to_day, days_between, start_of_month
from martwright.functions.rules import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_unfulfillable,
    is_delivered,
)
from martwright.marts import funnel
from martwright.operators.frames import (
    collect_distinct_values,
    alias_columns,
    union_all,
)
from martwright.operators.joins import enrich, semi_join
from martwright.operators.merge import latest_per_key, replace_rows
from martwright.schema import FEED_VERSION, ORDERS
from martwright.sources.store import PARTITION_COLUMN, Store, Transaction
from martwright.streaming.batches import publish_batches
from martwright.streaming.revisions import publish_revisions, revisions
from martwright.streaming.state import apply_deltas, signed_value, signed_count

DAILY_SALES = "daily_sales"
ORDER_FUNNEL = "order_funnel"
MISSED_PROMISES = "missed_promises"
OPEN_PROMISES = "open_promises"


def maintain_daily_sales(
    updates: DataFrame,
    item_totals: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_sales``: the feed's delivered orders, items and true GMV per purchase date.

    An order's previous contribution is retracted when its status or purchase date changes.
    """

    def process_batch(changes: DataFrame, txn: Transaction) -> None:
        deltas = enrich(changes.filter(is_delivered()), item_totals, "order_id").select(
            to_day(PURCHASED_AT).alias("date"),
            col("sign").alias("orders"),
            signed_value(zeroifnull("items_count")).alias("items_sold"),
            signed_value("order_total_value").alias("gmv"),
            signed_count("order_total_value").alias("priced"),
        )
        totals = apply_deltas(txn, DAILY_SALES, deltas, ["date"]).filter("orders > 0")
        txn.replace(
            DAILY_SALES, totals.withColumn("gmv", when(totals.priced > 0, totals.gmv))
        )

    order_versions = updates.select(
        *FEED_VERSION, "order_id", "order_status", PURCHASED_AT
    )
    changes = revisions(order_versions, ORDERS.key, max)
    return publish_revisions(
        changes, store, DAILY_SALES, process_batch, [item_totals], interval
    )


def maintain_order_funnel(
    updates: DataFrame,
    base_orders: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_funnel`` over ``base_orders``, upserting each order's latest version."""
    stages = {
        name: condition.eqNullSafe(True).cast("int")
        for name, condition in funnel.stages().items()
    }
    funnel_columns = [
        "order_id",
        start_of_month(PURCHASED_AT).alias("month"),
        *alias_columns(stages),
    ]
    base_orders = base_orders.select(*funnel_columns)

    def update_funnel(orders: DataFrame, txn: Transaction) -> None:
        deltas = orders.select(
            "month", *(signed_value(stage).alias(stage) for stage in stages)
        )
        totals = apply_deltas(txn, ORDER_FUNNEL, deltas, ["month"]).filter(
            "orders_created > 0"
        )
        txn.replace(ORDER_FUNNEL, funnel.with_rates(totals))

    def process_batch(changes: DataFrame, txn: Transaction) -> None:
        superseded = semi_join(base_orders, changes.filter("is_first"), ORDERS.key)
        update_funnel(union_all([changes, superseded.withColumn("sign", lit(-1))]), txn)

    changes = revisions(updates.select(*FEED_VERSION, *funnel_columns), ORDERS.key, max)
    bootstrap = partial(update_funnel, base_orders.withColumn("sign", lit(1)))
    return publish_revisions(
        changes, store, ORDER_FUNNEL, process_batch, [base_orders], interval, bootstrap
    )


def maintain_missed_promises(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``missed_promises``: orders delivered late, or overdue at the feed's high watermark.

    Spark's state holds every order's latest version and emits those that changed. Undelivered
    orders that are not yet overdue are stored in ``open_promises``, which is checked against the
    high watermark after each batch, so orders with no further updates are flagged too. Late
    deliveries are partitioned by the month in which they became known, and a partition is rewritten
    only if one of its rows is corrected or it needs compaction.
    """
    tracked_columns = ["order_id", "order_status", "promised_at", "delivered_at"]
    order_versions = updates.withColumnsRenamed(
        {ESTIMATED_DELIVERY_AT: "promised_at", DELIVERED_AT: "delivered_at"}
    )
    # Rows with a null order ID are kept as one group, because they also advance the high watermark.
    latest = latest_per_key(
        order_versions.select(*tracked_columns, *FEED_VERSION), ORDERS.key, FEED_VERSION
    )

    def process_batch(changes: DataFrame, txn: Transaction) -> None:
        is_open = isnull("delivered_at")
        promised_at = col("promised_at")
        partition = when(is_open, "open").otherwise(
            trunc("known_on", "month").cast("string")
        )
        high_watermark = _advance_high_watermark(txn, changes)

        orders = changes.select(
            *tracked_columns, to_day(high_watermark).alias("known_on")
        )
        stale_partitions = ["open"]
        if OPEN_PROMISES in txn:
            revised = semi_join(txn.read(MISSED_PROMISES), changes, ORDERS.key)
            stale_partitions += collect_distinct_values(
                revised, partition
            ) + txn.fragmented(MISSED_PROMISES)
            existing = union_all(
                [txn.read(MISSED_PROMISES, stale_partitions), txn.read(OPEN_PROMISES)]
            )
            orders = replace_rows(existing.select(*orders.columns), orders, ORDERS.key)

        fulfillable = orders.filter(
            isnotnull("order_id") & ~is_unfulfillable().eqNullSafe(True)
        )
        as_of = coalesce("delivered_at", high_watermark)
        alerts = fulfillable.filter(as_of > promised_at).withColumns(
            {
                "alert": when(is_open, "overdue").otherwise("delivered_late"),
                "days_late": days_between(promised_at, as_of),
                PARTITION_COLUMN: partition,
            }
        )
        txn.replace_parts(MISSED_PROMISES, alerts, stale_partitions)
        txn.replace(
            OPEN_PROMISES, fulfillable.filter(is_open & (high_watermark <= promised_at))
        )

    return publish_batches(latest, store, process_batch, interval)


def _advance_high_watermark(txn: Transaction, changes: DataFrame) -> Column:
    """Record the maximum ``changed_at`` seen so far in the transaction, and return it."""
    previous = lit(txn.marks.get("clock")).cast("timestamp_ntz")
    high_watermark = changes.agg(
        greatest(previous, F.max("changed_at")).cast("string")
    ).first()[0]
    txn.marks["clock"] = high_watermark
    return lit(high_watermark).cast("timestamp_ntz")

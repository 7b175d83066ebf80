"""A live customer cohort table, maintained from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.calendar import start_of_month
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered
from martwright.operators.joins import enrich
from martwright.schema import ORDERS
from martwright.sources.store import Snapshot, Store, Transaction
from martwright.streaming.revisions import publish_revisions, revisions
from martwright.streaming.state import signed_value, signed_count

COHORT_CHANGES = "customer_cohort_changes"


def maintain_customer_cohorts(
    orders: DataFrame,
    customers: DataFrame,
    item_totals: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each unique customer's cohort, last purchase, order count and true spend.

    The table is too large to scan or rewrite for every batch, so it is merge-on-read: each batch
    upserts its customers by appending their deltas. Read it with :func:`read_current_cohorts`.
    """

    def process_batch(changes: DataFrame, txn: Transaction) -> None:
        delivered = changes.filter(is_delivered())
        with_totals = enrich(delivered, item_totals, "order_id")
        deltas = enrich(
            with_totals, customers, "customer_id", keys_from=delivered
        ).select(
            UNIQUE_CUSTOMER_KEY,
            PURCHASED_AT,
            col("sign").alias("orders"),
            signed_value("order_total_value").alias("spent"),
            signed_count("order_total_value").alias("priced"),
        )
        txn.append(
            COHORT_CHANGES,
            _sum_deltas(deltas.dropna(subset=UNIQUE_CUSTOMER_KEY)),
            _sum_deltas,
        )

    order_versions = orders.select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    changes = revisions(order_versions, ORDERS.key, min)
    static_tables = [customers, item_totals]
    return publish_revisions(
        changes, store, COHORT_CHANGES, process_batch, static_tables, interval
    )


def read_current_cohorts(snapshot: Snapshot) -> DataFrame:
    """Return one row for each unique customer who currently has a delivered order."""
    first_purchase = F.min(PURCHASED_AT)
    purchases = _sum_deltas(snapshot.read(COHORT_CHANGES))
    return purchases.groupBy(UNIQUE_CUSTOMER_KEY).agg(
        start_of_month(first_purchase).alias("cohort_month"),
        first_purchase.alias("first_order_date"),
        F.max(PURCHASED_AT).alias("last_order_date"),
        F.sum("orders").alias("total_orders"),
        when(F.sum("priced") > 0, F.sum("spent")).alias("total_spent"),
    )


def _sum_deltas(entries: DataFrame) -> DataFrame:
    """Sum deltas per customer and purchase time, as a first or last purchase may be retracted."""
    sums = entries.groupBy(UNIQUE_CUSTOMER_KEY, PURCHASED_AT).agg(
        F.sum("orders").alias("orders"),
        F.sum("spent").cast("decimal(38, 2)").alias("spent"),
        F.sum("priced").alias("priced"),
    )
    return sums.filter("orders <> 0 OR spent <> 0 OR priced <> 0")

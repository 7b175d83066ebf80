"""Live tables maintained from the order item stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.calendar import start_of_week
from martwright.functions.rules import PURCHASED_AT, is_delivered
from martwright.operators.dedup import find_new_rows, has_non_null_key, nulls_last
from martwright.operators.frames import union_all
from martwright.operators.integrity import with_violations
from martwright.operators.joins import enrich, prefilter_by_keys
from martwright.schema import ITEMS, Table
from martwright.sources.scratch import materialize
from martwright.sources.store import Store, Transaction
from martwright.streaming.batches import publish_batches
from martwright.streaming.state import (
    FIRST_SEEN,
    Arrivals,
    apply_deltas,
    signed_value,
    signed_count,
    with_arrival_marks,
)

CATEGORY_SALES = "category_sales"

_ORDER_LINES = "order_lines"
_SALES_GROUP_KEYS = ("week", "category")


def maintain_order_items(
    items: DataFrame,
    read_parent: Callable[[Table], DataFrame],
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_items``, which keeps the first valid row per key, and its quarantine table.

    A row is valid if its key has no nulls and its order, product and seller exist in the tables
    returned by ``read_parent``. A quarantined row does not block a later row with the same key.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        def get_parent_keys(parent: Table) -> DataFrame:
            return prefilter_by_keys(
                read_parent(parent).select(*parent.key), batch, parent.key
            ).distinct()

        arrivals = Arrivals(batch, ITEMS.key)
        checked = with_violations(
            arrivals.rows, ITEMS, get_parent_keys, domains=False, keys_from=batch
        )
        checked = materialize(checked, dense=True)
        valid = checked.filter(isnull("reason")).drop("reason")
        existing = arrivals.earlier(txn, ITEMS.name, like=valid)
        arrivals.append(txn, ITEMS.name, find_new_rows(valid, ITEMS.key, existing))
        txn.append(
            ITEMS.quarantine_name, checked.drop(FIRST_SEEN).dropna(subset="reason")
        )

    return publish_batches(
        with_arrival_marks(items, ITEMS.key), store, process_batch, interval
    )


def maintain_category_sales(
    items: DataFrame,
    orders: DataFrame,
    product_categories: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``category_sales``: orders, items and revenue per purchase week and category.

    As in a batch load, deduplication keeps the item row that sorts first, even if it arrives last.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        line = struct(
            nulls_last(
                ["product_id", "seller_id", "shipping_limit_date", "price"]
            ).alias("row"),
            (is_delivered() & isnotnull("category")).alias("sold"),
            start_of_week(PURCHASED_AT).alias("week"),
            "category",
        )
        arrivals = Arrivals(batch, ["order_id"])
        incoming = arrivals.rows.filter(has_non_null_key(ITEMS.key))
        incoming = enrich(incoming, product_categories, "product_id", keys_from=batch)
        incoming = enrich(incoming, orders, "order_id", keys_from=batch)
        lines = incoming.groupBy(*ITEMS.key, FIRST_SEEN).agg(F.min(line).alias("line"))
        existing = arrivals.earlier(txn, _ORDER_LINES, like=lines)
        deltas = _compute_sales_deltas(
            existing, arrivals.append(txn, _ORDER_LINES, lines)
        )
        totals = apply_deltas(txn, CATEGORY_SALES, deltas, _SALES_GROUP_KEYS)
        revenue = when(totals.priced > 0, totals.revenue)
        txn.replace(
            CATEGORY_SALES,
            totals.withColumn("revenue", revenue).filter("items_sold > 0"),
        )

    return publish_batches(
        with_arrival_marks(items, ["order_id"]), store, process_batch, interval
    )


def _compute_sales_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the net change in each affected order's sales per week and category.

    An order counts towards a group for as long as it has at least one line in that group.
    """
    candidates = union_all([existing.withColumn("earlier", col("line")), incoming])
    min_exprs = F.min("earlier").alias("old"), F.min("line").alias("new")
    deduplicated = candidates.groupBy(*ITEMS.key).agg(*min_exprs)
    lines = deduplicated.selectExpr(
        "order_id", "explode(map(-1, old, 1, new)) AS (sign, line)"
    )
    return (
        lines.select("order_id", "sign", "line.*")
        .filter("sold")
        .groupBy("order_id", *_SALES_GROUP_KEYS)
        .agg(
            expr("(min(sign) + max(sign)) div 2").alias("orders"),
            F.sum("sign").alias("items_sold"),
            F.sum(signed_value("row.price")).alias("revenue"),
            F.sum(signed_count("row.price")).alias("priced"),
        )
        .drop("order_id")
    )

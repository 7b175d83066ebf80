"""Entry point for marketplace data: deduplicated tables and base views for analyses."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered
from martwright.marts import orders as order_mart
from martwright.marts import products as product_mart
from martwright.marts import rfm
from martwright.operators.dedup import dedup_rows, deduplicate
from martwright.operators.joins import lookup_join
from martwright.schema import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Table,
)
from martwright.sources.staging import read_staged
from martwright.sources.store import Snapshot, Store, open_layer

AmountMode = Literal["reported", "true"]


class Marketplace:
    """Lazy views over source files or a warehouse.

    Each view reads, deduplicates and joins only the requested data, so a customer query never scans
    items and a score query never shuffles review text. If a materialized mart was built from the
    same raw tables and covers the query, it is read instead.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        load_id: str | None = None,
        marts: Snapshot | None = None,
    ):
        """``read`` loads a table. A ``load_id`` means the tables are already deduplicated."""
        self.read = read
        self._load_id = load_id
        self._marts = marts

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> Marketplace:
        """Open a directory of source Parquet tables, a warehouse, or a single warehouse layer."""
        layer = Store(spark, source).snapshot()
        if ORDERS.name in layer:
            return cls.loaded(layer)
        if ORDERS.staging_name in layer:
            return cls(lambda table: layer.read(table.staging_name))
        raw = open_layer(spark, source, layers.RAW).snapshot()
        if ORDERS.name in raw:
            return cls.loaded(
                raw, open_layer(spark, source, layers.ANALYTICS).snapshot()
            )
        return cls(lambda table: read_staged(spark, source, table))

    @classmethod
    def loaded(cls, raw: Snapshot, marts: Snapshot | None = None) -> Marketplace:
        return cls(lambda table: raw.read(table.name), raw.id, marts)

    def provenance(self, amounts: AmountMode) -> str | None:
        """Return the lineage tag for marts built from this load, or None for a mutable source."""
        return self._load_id and f"{amounts} amounts of load {self._load_id}"

    def current_marts(
        self, *names: str, amounts: AmountMode | None = None
    ) -> Snapshot | None:
        """Return the marts snapshot if all named marts match this load and amount mode."""
        if amounts not in (None, "reported", "true"):
            raise ValueError(f"amounts must be 'reported' or 'true', not {amounts!r}")
        tags = {
            self.provenance(mode)
            for mode in get_args(AmountMode)
            if amounts in (None, mode)
        }
        if self._marts and all(self._marts.marks.get(name) in tags for name in names):
            return self._marts
        return None

    def table(self, table: Table, *columns: str) -> DataFrame:
        """Return a deduplicated table with its key and ``columns``, or all columns by default."""
        output_columns = [*table.key, *columns] if columns else table.columns
        df = self.read(table)
        if self._load_id:
            return df.selectExpr(*output_columns)
        if not table.key:
            return dedup_rows(df).selectExpr(*output_columns)
        # Ties are broken in column order, so columns after the last output column can be pruned.
        dedup_columns = table.columns[
            : max(map(table.columns.index, output_columns)) + 1
        ]
        return deduplicate(df.selectExpr(*dedup_columns), table.key).selectExpr(
            *output_columns
        )

    def orders(
        self,
        *,
        person: bool = False,
        state: bool = False,
        address: bool = False,
        delivery: bool = False,
        timeline: bool = False,
        score: bool = False,
        amounts: AmountMode | None = None,
    ) -> DataFrame:
        """Return all orders with ID, account, status, purchase timestamp and the requested columns.

        :param person: add ``customer_unique_id``.
        :param state: add ``customer_unique_id`` and ``customer_state``.
        :param address: add ``customer_unique_id`` and the account's zip prefix, city and state.
        :param delivery: add the actual and estimated delivery timestamps and durations in days.
        :param timeline: add the delivery columns and the approval and shipping timestamps.
        :param score: add the highest valid ``review_score``.
        :param amounts: add the reported or true order value, freight, total and item count.
        """
        marts = self.current_marts("orders_enriched", amounts=amounts)
        if marts and not (address or timeline):
            # Drop unrequested aggregates to avoid name collisions with item and payment columns.
            enriched = marts.read("orders_enriched").drop(
                "payment_type", "payment_installments"
            )
            return enriched if amounts else enriched.drop(*order_mart.AMOUNT_COLUMNS)

        if delivery or timeline:
            orders = order_mart.with_delivery_days(self.table(ORDERS))
        else:
            orders = self.table(ORDERS, "customer_id", "order_status", PURCHASED_AT)
        if amounts:
            items = self.table(ITEMS, "price", "freight_value")
            orders = order_mart.with_item_totals(orders, items)
        if score:
            reviews = self.table(REVIEWS, "order_id", "review_score")
            orders = order_mart.with_reviews(orders, reviews, dated=False)
        if amounts == "reported":
            orders = order_mart.with_reported_amounts(self.with_fanout(orders))
        if state or address:
            orders = order_mart.with_customer(orders, self.table(CUSTOMERS))
        elif person:
            orders = order_mart.with_customer(
                orders, self.table(CUSTOMERS, UNIQUE_CUSTOMER_KEY)
            )
        return orders

    def delivered_orders(self, **parts: bool | AmountMode) -> DataFrame:
        """Return :meth:`orders` filtered to delivered orders."""
        return self.orders(**parts).filter(is_delivered())

    def with_fanout(self, orders: DataFrame) -> DataFrame:
        """Add ``fanout``, the number of times each item is counted in the reported amounts."""
        return order_mart.with_fanout(
            orders, self.table(PAYMENTS), self.table(REVIEWS, "order_id")
        )

    def orders_enriched(self, fanout: bool = True) -> DataFrame:
        tables = map(self.table, (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS))
        return order_mart.orders_enriched(*tables, fanout=fanout)

    def products_enriched(self, *columns: str) -> DataFrame:
        """Return products with their English category, selecting ``columns`` as in :meth:`table`."""
        products = self.table(PRODUCTS, *columns)
        return product_mart.products_enriched(products, self.table(CATEGORIES))

    def categorised_items(self, prices: bool = False) -> DataFrame:
        """Return items of known products with their category; ``prices`` adds price and freight."""
        items = self.table(
            ITEMS, "product_id", *(("price", "freight_value") if prices else ())
        )
        return product_mart.join_product_category(
            items, self.products_enriched("product_category_name")
        )

    def category_totals(self, prices: bool = False) -> DataFrame:
        """Aggregate items by order and category, for orders of any status."""
        return product_mart.category_totals(self.categorised_items(prices), prices)

    def category_baskets(self) -> DataFrame:
        """Return the distinct categories in each order, regardless of status."""
        return product_mart.category_baskets(self.categorised_items())

    def sold_lines(self, prices: bool = False, **parts: bool) -> DataFrame:
        """Return categorised line items of delivered orders, with the requested order columns."""
        orders = self.delivered_orders(**parts)
        return lookup_join(self.categorised_items(prices), orders, "order_id", "inner")

    def sold_units(self) -> DataFrame:
        """Return delivered items with a non-null ``product_id``, even if the product is unknown."""
        items = self.table(ITEMS, "product_id").filter("product_id IS NOT NULL")
        return lookup_join(items, self.delivered_orders(), "order_id", "inner")

    def rfm_segments(self) -> DataFrame:
        if marts := self.current_marts("rfm_segments", amounts="reported"):
            return marts.read("rfm_segments")
        return rfm.rfm_segments(self.orders(person=True, amounts="reported"))

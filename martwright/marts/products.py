"""Products enriched with translated categories, and sales performance by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from martwright.functions.calendar import SECONDS_PER_DAY
from martwright.functions.ratios import rounded_ratio
from martwright.functions.rules import (
    UNIQUE_CUSTOMER_KEY,
    UNKNOWN_CATEGORY,
    delivery_seconds,
    is_delivered,
    line_total,
)
from martwright.operators.joins import lookup_join


def products_enriched(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_english`` to every product, null if its category has no translation."""
    translations = categories.select(
        "product_category_name",
        col("product_category_name_english").alias("category_english"),
    )
    return lookup_join(products, translations, "product_category_name")


def product_categories(enriched_products: DataFrame) -> DataFrame:
    """Map each product to its reporting ``category``, defaulting to ``UNKNOWN_CATEGORY``."""
    category = coalesce("category_english", lit(UNKNOWN_CATEGORY))
    return enriched_products.select("product_id", category.alias("category"))


def join_product_category(items: DataFrame, enriched_products: DataFrame) -> DataFrame:
    """Add ``category`` to each item, dropping items with no matching product."""
    return lookup_join(
        items, product_categories(enriched_products), "product_id", "inner"
    )


def category_totals(categorised_items: DataFrame, prices: bool = True) -> DataFrame:
    """Compute ``items_sold`` per order and category, plus summed amounts if ``prices`` is true.

    Pre-aggregating reduces even a bulk order to a few rows, avoiding skew in the join to orders.
    """
    amount_exprs = [
        F.sum("price").alias("revenue"),
        count("price").alias("priced"),
        F.sum("freight_value").alias("freight"),
        F.sum(line_total()).alias("gmv"),
    ]
    return categorised_items.groupBy("order_id", "category").agg(
        count("*").alias("items_sold"), *(amount_exprs if prices else [])
    )


def category_baskets(categorised_items: DataFrame) -> DataFrame:
    """Collect each order's distinct categories into a sorted ``basket`` array.

    The array length is bounded by the size of the translation table.
    """
    basket = sort_array(collect_set("category"))
    return categorised_items.groupBy("order_id").agg(basket.alias("basket"))


def category_performance(
    totals: DataFrame, orders: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Compute sales, delivery time and rating per category from :func:`category_totals` and orders.

    Uses true amounts (no fan-out). Averages are weighted by item count.
    ``measures`` selects a subset of the metrics; all are returned by default.
    """

    def item_weighted_mean(value: Column, scale: int, divisor: int = 1) -> Column:
        weight = when(value.isNotNull(), col("items_sold"))
        return rounded_ratio(F.sum(value * weight), F.sum(weight) * divisor, scale)

    agg_exprs = {
        "orders": count("*"),
        "customers": count_distinct(UNIQUE_CUSTOMER_KEY),
        "revenue": F.sum("revenue"),
        "avg_item_price": rounded_ratio(F.sum("revenue"), F.sum("priced"), 2),
        "total_gmv": F.sum("gmv"),
        "avg_delivery_days": item_weighted_mean(delivery_seconds(), 1, SECONDS_PER_DAY),
        "avg_review_score": item_weighted_mean(col("review_score"), 2),
        "items_sold": F.sum("items_sold"),
    }
    return (
        sold(totals, orders)
        .groupBy("category")
        .agg(*(agg_exprs[name].alias(name) for name in measures or agg_exprs))
    )


def sold(order_aggregates: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join category totals or baskets to delivered orders on ``order_id``."""
    return order_aggregates.join(orders.filter(is_delivered()), "order_id")

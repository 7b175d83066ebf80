"""Cross-selling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.marketplace import Marketplace
from martwright.marts.products import sold
from martwright.reports import baskets
from martwright.sources.scratch import keeps_only_result


@keeps_only_result
def category_cross_sell(spark: SparkSession, source: str) -> DataFrame:
    """Find categories bought in the same order, with support, confidence and lift."""
    market = Marketplace.open(spark, source)
    return baskets.category_cross_sell(sold(market.category_baskets(), market.orders()))


@keeps_only_result
def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order."""
    market = Marketplace.open(spark, source)
    return baskets.frequent_category_sets(
        sold(market.category_baskets(), market.orders())
    )


@keeps_only_result
def copurchase_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group repeatedly co-purchased products to identify bundle candidates."""
    return baskets.copurchase_groups(Marketplace.open(spark, source).sold_units())


@keeps_only_result
def copurchase_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph to identify anchor products."""
    return baskets.copurchase_rank(Marketplace.open(spark, source).sold_units())

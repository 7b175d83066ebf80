"""Unit economics and customer satisfaction metrics for delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, when

from martwright.functions.calendar import start_of_month
from martwright.functions.ratios import rounded_mean, rounded_percent
from martwright.functions.rules import (
    PURCHASED_AT,
    is_delivered,
    is_detractor,
    is_on_time,
    is_passive,
    is_promoter,
)


def unit_economics(orders: DataFrame) -> DataFrame:
    """Compute revenue, delivery cost and margin per purchase month and customer state.

    Freight is treated as a cost. ``contribution_margin`` sums per-order margins while
    ``margin_pct`` uses the two totals, so they diverge when one of an order's amounts is null.
    """
    margin = col("order_value") - col("freight_value")
    revenue = F.sum("order_value")
    cost = F.sum("freight_value")
    return (
        orders.filter(is_delivered())
        .groupBy(start_of_month(PURCHASED_AT).alias("month"), "customer_state")
        .agg(
            count("*").alias("orders"),
            revenue.alias("revenue"),
            cost.alias("delivery_cost"),
            F.sum(margin).alias("contribution_margin"),
            rounded_mean("order_value").alias("avg_revenue_per_order"),
            rounded_mean("freight_value").alias("avg_delivery_cost_per_order"),
            rounded_mean(margin).alias("avg_margin_per_order"),
            rounded_percent(revenue - cost, revenue).alias("margin_pct"),
        )
    )


def satisfaction_metrics(orders: DataFrame) -> DataFrame:
    """Compute ratings, net promoter score, and on-time versus delayed ratings per purchase month.

    Each rated order is counted once. Orders with an unknown delivery time are treated as delayed.
    """
    score = col("review_score")
    on_time = is_on_time()
    rated_count = count("*")
    promoters = count_if(is_promoter())
    detractors = count_if(is_detractor())
    return (
        orders.filter(is_delivered() & score.isNotNull())
        .groupBy(start_of_month(PURCHASED_AT).alias("month"))
        .agg(
            rated_count.alias("reviews_total"),
            rounded_mean(score).alias("avg_score"),
            promoters.alias("promoters"),
            count_if(is_passive()).alias("passives"),
            detractors.alias("detractors"),
            rounded_percent(promoters - detractors, rated_count).alias("nps"),
            rounded_mean(when(on_time, score)).alias("avg_score_on_time"),
            rounded_mean(when(~on_time, score)).alias("avg_score_delayed"),
        )
        .orderBy(asc_nulls_last("month"))
    )

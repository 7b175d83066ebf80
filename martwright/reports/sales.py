"""Sales reports by category, product, seller, payment type and time period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    isnotnull,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from martwright.functions.calendar import (
    day_index,
    month_from_index,
    month_index,
    start_of_month,
)
from martwright.functions.ratios import mean, percent, percent_true, ratio
from martwright.functions.rules import (
    UNIQUE_CUSTOMER_KEY,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
    is_on_time,
)
from martwright.operators.cubes import cube_with_distinct
from martwright.operators.frames import over_global_window, scalar
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import (
    RunningTotal,
    top_per_group,
    with_running_totals,
)
from martwright.operators.series import fill_gaps
from martwright.sources.scratch import materialize

# Metrics to rank categories by, each mapped to an optional minimum threshold.
CATEGORY_RANKINGS = {
    "orders": None,
    "revenue": None,
    "avg_item_price": None,
    "avg_review_score": 4.4,
}

# 52 weeks, so that weekdays align.
_YOY_LAG_DAYS = 364


def top_categories(
    performance: DataFrame,
    thresholds: Mapping[str, float | None] = CATEGORY_RANKINGS,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` categories for each metric, breaking ties by category name."""

    def apply_threshold(metric: str, min_value: float | None) -> Column:
        value = col(metric).cast("double")
        return (value if min_value is None else when(value >= min_value, value)).alias(
            metric
        )

    metric_values = (
        performance.select(
            "category", *(apply_threshold(*item) for item in thresholds.items())
        )
        .unpivot("category", list(thresholds), "metric", "value")
        .filter(isnotnull("value"))
    )
    top_k = top_per_group(metric_values, ["metric"], [desc("value"), "category"], k)
    return top_k.select("metric", "rank", "category", "value")


def sales_trend(daily_metrics: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with moving averages, running total and year-over-year ratio.

    The windows are unpartitioned, but the series has only one row per calendar day.
    """
    daily_sales = daily_metrics.filter(isnotnull("date")).select(
        day_index("date").alias("day"), "orders", zeroifnull("gmv").alias("gmv")
    )
    day_window = Window.orderBy("day")

    def moving_average(num_days: int) -> Column:
        rolling_window = day_window.rowsBetween(1 - num_days, 0)
        is_full_window = count("*").over(rolling_window) == num_days
        return when(
            is_full_window, ratio(F.sum("gmv").over(rolling_window), lit(num_days))
        )

    prev_year_avg = lag("gmv_avg_28d", _YOY_LAG_DAYS).over(day_window)
    return (
        fill_gaps(daily_sales, [], "day", zeroed=["orders", "gmv"])
        .withColumns(
            {
                "gmv_avg_7d": moving_average(7),
                "gmv_avg_28d": moving_average(28),
                "cumulative_gmv": F.sum("gmv").over(day_window),
            }
        )
        .withColumn("yoy_ratio", ratio("gmv_avg_28d", prev_year_avg))
        .withColumn("day", date_from_unix_date("day"))
        .withColumnRenamed("day", "date")
    )


def category_sales_trend(category_totals: DataFrame) -> DataFrame:
    """Return monthly sales, market share, rank and month-over-month growth per category."""
    monthly_sales = (
        category_totals.filter(isnotnull(PURCHASED_AT))
        .groupBy("category", month_index(PURCHASED_AT).alias("index"))
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("items_sold", "revenue"))
        )
    )
    gap_filled = fill_gaps(
        monthly_sales,
        ["category"],
        "index",
        zeroed=["items_sold", "revenue"],
        first=over_global_window(F.min("index")),
        last=over_global_window(F.max("index")),
    )
    month_window = Window.partitionBy("index")
    rank = row_number().over(month_window.orderBy(desc("revenue"), "category"))
    prev_revenue = lag("revenue").over(Window.partitionBy("category").orderBy("index"))
    return gap_filled.select(
        "category",
        month_from_index("index").alias("month"),
        "items_sold",
        "revenue",
        percent("revenue", F.sum("revenue").over(month_window)).alias("share_pct"),
        rank.cast("long").alias("rank"),
        percent(col("revenue") - prev_revenue, prev_revenue).alias("growth_pct"),
    )


def product_abc_classes(
    line_items: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue, overall and per category, and assign ABC classes.

    Class A contains the top products needed to reach ``a_pct`` percent of revenue, class B the
    additional products needed to reach ``b_pct`` percent, and class C the rest.
    """
    product_sales = materialize(
        line_items.groupBy("product_id", "category")
        .agg(count("*").alias("items_sold"), F.sum("price").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        product_sales,
        [desc("revenue"), "product_id"],
        {
            "rank": RunningTotal(lit(1)),
            "category_rank": RunningTotal(lit(1), within=("category",)),
            "through": RunningTotal(col("revenue")),
        },
    ).withColumn("total", scalar(product_sales, F.sum("revenue")))
    prior_x100 = (col("through") - col("revenue")) * 100
    total = col("total")
    abc_class = (
        when(prior_x100 < total * a_pct, "A")
        .when(prior_x100 < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {"cumulative_pct": percent("through", "total"), "abc_class": abc_class}
    ).drop("through", "total")


def sales_cube(category_totals: DataFrame) -> DataFrame:
    """Build a sales cube over month, state and category, with all subtotals.

    Order and customer counts are exact distinct counts at every level. An order has one month and
    one state, so counting only its first row avoids double counting across categories.
    """
    is_first_row = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    facts = category_totals.withColumns(
        {
            "month": start_of_month(PURCHASED_AT),
            "in_category": lit(1),
            "overall": is_first_row.cast("int"),
        }
    )
    measures = ["items_sold", "revenue", "freight"]
    dimensions = ["month", "customer_state", "category"]
    cube = cube_with_distinct(
        facts, dimensions, UNIQUE_CUSTOMER_KEY, ["in_category", "overall", *measures]
    )
    return cube.selectExpr(
        "by_month",
        "by_customer_state AS by_state",
        "by_category",
        *dimensions,
        "if(by_category, in_category, overall) AS orders",
        "distinct_count AS customers",
        *measures,
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each seller's sales, late handover rate, on-time delivery rate and review score.

    Handovers are measured per item. On-time rate and review score count each order once per seller.
    """
    is_late = col(SHIPPED_AT) > col("shipping_limit_date")
    shipments = (
        lookup_join(items, orders.filter(is_delivered()), "order_id", "inner")
        .groupBy("seller_id", "order_id", is_on_time().alias("on_time"), "review_score")
        .agg(
            count("*").alias("items_sold"),
            F.sum("price").alias("revenue"),
            count_if(is_late).alias("late"),
            count(is_late).alias("timed"),
        )
    )
    metrics = shipments.groupBy("seller_id").agg(
        count("*").alias("orders"),
        F.sum("items_sold").alias("items_sold"),
        F.sum("revenue").alias("revenue"),
        percent(F.sum("late"), F.sum("timed")).alias("late_handover_pct"),
        percent_true("on_time").alias("on_time_pct"),
        mean("review_score").alias("avg_review_score"),
    )
    scorecard = sellers.select("seller_id", "seller_state").join(
        metrics, "seller_id", "left"
    )
    return scorecard.fillna(0, ["orders", "items_sold"])


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments for delivered orders by month and payment type.

    An order paid with multiple payment types is counted under each of them.
    """
    order_months = orders.filter(is_delivered()).select(
        "order_id", start_of_month(PURCHASED_AT).alias("month")
    )
    total_paid = F.sum("payment_value")
    return (
        lookup_join(payments, order_months, "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(
            count("*").alias("payments"),
            count_distinct("order_id").alias("orders"),
            total_paid.alias("paid"),
            percent(
                total_paid, F.sum(total_paid).over(Window.partitionBy("month"))
            ).alias("paid_pct"),
            mean("payment_installments").alias("avg_installments"),
        )
    )

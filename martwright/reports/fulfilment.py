"""Fulfilment reports: delivery performance and its effect on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    regr_r2,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from martwright.functions.calendar import DAYS_PER_WEEK, day_index
from martwright.functions.ratios import mean, percent, percent_true, ratio
from martwright.functions.rules import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_unfulfillable,
    is_delivered,
    is_on_time,
    is_promoter,
    mean_delivery_days,
)
from martwright.operators.frames import over_global_window
from martwright.operators.series import fill_gaps

FUNNEL_STAGES = ("created", "approved", "shipped", "delivered")

# Delivery time buckets and their inclusive upper bounds, in fractional days.
DELIVERY_BUCKETS = {"0-7": 7, "8-14": 14, "15-21": 21, "22-30": 30, "30+": float("inf")}


def funnel_summary(order_funnel: DataFrame) -> DataFrame:
    """Return overall orders and drop-off per stage, as counts and shares of created orders."""
    count_cols = [f"orders_{stage}" for stage in FUNNEL_STAGES]
    totals = order_funnel.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    previous_counts = [lit(None).cast("long"), *map(col, count_cols)]
    stage_structs = [
        struct(
            lit(index + 1).cast("long").alias("stage_no"),
            lit(stage).alias("stage"),
            col(count_cols[index]).alias("orders"),
            (previous_counts[index] - col(count_cols[index])).alias("lost_orders"),
        )
        for index, stage in enumerate(FUNNEL_STAGES)
    ]
    return totals.select("orders_created", inline(array(*stage_structs))).select(
        "stage_no",
        "stage",
        "orders",
        percent("orders", "orders_created").alias("pct_of_created"),
        "lost_orders",
        percent("lost_orders", "orders_created").alias("lost_pct"),
    )


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Return one row: mean freight, its share of order value, on-time rate, mean delivery days."""
    return orders.filter(is_delivered()).agg(
        count("*").alias("orders"),
        mean("freight_value").alias("avg_freight"),
        percent(F.sum("freight_value"), F.sum("order_total_value")).alias(
            "freight_share_pct"
        ),
        percent_true(is_on_time()).alias("on_time_pct"),
        mean_delivery_days().alias("avg_delivery_days"),
    )


def rating_by_delivery_time(orders: DataFrame) -> DataFrame:
    """Return the mean review score and share of positive reviews per delivery time bucket."""
    days = col("delivery_days_actual")
    bucket = coalesce(
        *(when(days <= max_days, name) for name, max_days in DELIVERY_BUCKETS.items())
    )
    return (
        orders.filter(is_delivered() & _has_score_and_delivery_days())
        .groupBy(bucket.alias("delivery_bucket"))
        .agg(
            count("*").alias("orders"),
            mean("review_score").alias("avg_score"),
            percent_true(is_promoter()).alias("positive_pct"),
        )
    )


def rating_delay_regression(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of review score on delivery weeks, overall and per state."""
    observations = orders.filter(
        is_delivered() & _has_score_and_delivery_days()
    ).select(
        "customer_state",
        col("review_score").alias("score"),
        (col("delivery_days_actual") / DAYS_PER_WEEK).alias("weeks"),
    )
    # Add an all-null row so the rollup emits the overall row even for empty input.
    padded = observations.unionByName(
        orders.sparkSession.range(1).select(), allowMissingColumns=True
    )
    # Detect constant columns with min and max; a floating-point variance may not be exactly zero.
    weeks_vary, scores_vary = (F.min(name) < F.max(name) for name in ("weeks", "score"))
    slope = when(weeks_vary & scores_vary, regr_slope("score", "weeks")).when(
        weeks_vary, 0.0
    )
    fits = padded.rollup("customer_state").agg(
        when(grouping("customer_state") == 1, "all").otherwise("state").alias("scope"),
        count("score").alias("orders"),
        slope.alias("slope_per_week"),
        (mean("score") - slope * avg("weeks")).alias("intercept"),
        when(weeks_vary & scores_vary, regr_r2("score", "weeks")).alias("r_squared"),
    )
    return fits.filter("scope = 'all' OR orders > 0").select(
        "scope", "customer_state", "orders", "slope_per_week", "intercept", "r_squared"
    )


def express_delivery_candidates(
    sold_totals: DataFrame, slow_after_days: int = 14
) -> DataFrame:
    """Flag categories priced above average whose mean score drops by 0.5+ on slow deliveries."""
    score = col("review_score")
    is_slow = when(score.isNotNull(), col("delivery_days_actual") > slow_after_days)
    category_totals = sold_totals.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
        count_if(~is_slow).alias("fast_orders"),
        count_if(is_slow).alias("slow_orders"),
        F.sum(when(~is_slow, score)).cast("decimal(19,0)").alias("fast_points"),
        F.sum(when(is_slow, score)).cast("decimal(19,0)").alias("slow_points"),
    )
    # Cross-multiply both comparisons to avoid rounding, so a drop of exactly 0.5 qualifies.
    revenue = col("revenue")
    priced_units = col("priced")
    is_above_avg_price = (
        revenue * over_global_window(F.sum(priced_units))
        > over_global_window(F.sum(revenue)) * priced_units
    )
    has_score_drop = expr(
        "2 * (fast_points * slow_orders - slow_points * fast_orders)"
        " >= CAST(fast_orders AS decimal(19,0)) * slow_orders"
    )
    return category_totals.select(
        "category",
        ratio(revenue, priced_units).alias("avg_item_price"),
        "fast_orders",
        "slow_orders",
        ratio("fast_points", "fast_orders").alias("avg_score_fast"),
        ratio("slow_points", "slow_orders").alias("avg_score_slow"),
        coalesce(is_above_avg_price & has_score_drop, lit(False)).alias("candidate"),
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per day and customer state.

    Instead of exploding to one row per day, each order emits a delta when it opens, becomes overdue
    and closes. Running sums of the deltas per state give the daily backlog.
    """
    is_untracked = is_unfulfillable() | (is_delivered() & isnull(DELIVERED_AT))
    intervals = orders.filter(
        isnotnull(PURCHASED_AT) & ~is_untracked.eqNullSafe(True)
    ).select(
        "customer_state",
        day_index(PURCHASED_AT).alias("opens"),
        day_index(DELIVERED_AT).alias("arrives"),
        day_index(ESTIMATED_DELIVERY_AT).alias("promised"),
    )
    open_day = col("opens")
    close_day = when(isnotnull("arrives"), greatest("arrives", open_day))
    due_day = when(isnotnull("promised"), greatest("promised", open_day))
    becomes_overdue = due_day.isNotNull() & (close_day.isNull() | (due_day < close_day))

    def build_delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )

    deltas = array(
        build_delta(open_day, 1, lit(0)),
        build_delta(when(becomes_overdue, due_day), 0, lit(1)),
        build_delta(close_day, -1, -becomes_overdue.cast("int")),
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = (
        intervals.select("customer_state", "opens", inline(deltas))
        .filter(isnotnull("day"))
        .groupBy("customer_state", "day")
        .agg(
            F.sum(F.sum("opened")).over(state_window).alias("open_orders"),
            F.sum(F.sum("overdue")).over(state_window).alias("overdue_orders"),
            F.sum(F.sum(col("opened") * open_day))
            .over(state_window)
            .alias("opening_days"),
            F.max(open_day).alias("last_purchase"),
        )
        .withColumn("last_purchase", over_global_window(F.max("last_purchase")))
        .filter("day <= last_purchase")
    )
    total_age = col("day") * col("open_orders") - col("opening_days")
    return (
        fill_gaps(running_totals, ["customer_state"], "day", last=col("last_purchase"))
        .filter("open_orders > 0")
        .select(
            date_from_unix_date("day").alias("date"),
            "customer_state",
            "open_orders",
            "overdue_orders",
            ratio(total_age, "open_orders").alias("avg_age_days"),
        )
    )


def _has_score_and_delivery_days() -> Column:
    return isnotnull("review_score") & isnotnull("delivery_days_actual")

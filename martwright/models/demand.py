"""Weekly demand forecasts by category.

Weekly sales per category are too noisy to estimate a trend, so the forecast is top-down: a linear
trend is fitted to total demand, then allocated by each category's recent market share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from martwright.functions.calendar import DAYS_PER_WEEK, start_of_day, start_of_week
from martwright.functions.rules import PURCHASED_AT
from martwright.operators.frames import over_global_window, scalar
from martwright.operators.series import fill_gaps
from martwright.sources.scratch import materialize

# Half-life of the exponential decay that downweights older weeks.
HALF_LIFE_WEEKS = 26


def category_demand_forecast(
    totals: DataFrame, orders: DataFrame, horizon: int = 8
) -> DataFrame:
    """Forecast the last ``horizon`` complete weeks from earlier weeks, alongside actual sales.

    Demand comes from the category ``totals`` of ``orders``, regardless of status. The week of the
    latest purchase is incomplete and is excluded.
    """
    weeks_to_end = datediff(over_global_window(F.max("week")), "week") / DAYS_PER_WEEK
    # History ends at step 0, and the forecast horizon starts at step 1.
    weekly_sales = materialize(
        totals.join(orders.filter(isnotnull(PURCHASED_AT)), "order_id")
        .groupBy("category", start_of_week(PURCHASED_AT).alias("week"))
        .agg(F.sum("items_sold").alias("units"))
        .withColumn("step", (horizon + 1 - weeks_to_end).cast("int"))
    )
    history = weekly_sales.filter("step <= 0")
    weighted_units = F.sum(col("units") * _decay_weight())
    shares = history.groupBy("category").agg(
        zeroifnull(
            try_divide(weighted_units, over_global_window(F.sum(weighted_units)))
        ).alias("share"),
        F.max(date_sub("week", col("step") * DAYS_PER_WEEK)).alias("last_week"),
    )
    market_forecast = col("line.level") + col("line.slope") * col("step")
    return (
        shares.withColumn("line", _fit_market_trend(history))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .join(weekly_sales, ["category", "step"], "left")
        .select(
            "category",
            start_of_day(date_add("last_week", col("step") * DAYS_PER_WEEK)).alias(
                "week"
            ),
            zeroifnull("units").alias("actual_units"),
            (col("share") * greatest(market_forecast, lit(0.0))).alias(
                "forecast_units"
            ),
        )
    )


def _decay_weight() -> Column:
    return F.pow(2.0, col("step") / HALF_LIFE_WEEKS)


def _fit_market_trend(history: DataFrame) -> Column:
    """Return the weighted least-squares ``level`` at step 0 and ``slope`` of total weekly units."""
    totals = history.groupBy("step").agg(F.sum("units").alias("units"))
    # A rolling median prevents a one-week sales spike from skewing the trend.
    window = Window.orderBy("step").rowsBetween(-2, 2)
    smoothed = fill_gaps(totals, [], "step", zeroed=["units"], last=lit(0)).withColumn(
        "units", percentile("units", 0.5).over(window)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(_decay_weight() * value) / F.sum(_decay_weight())

    x = col("step").cast("double")
    y = col("units")
    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    slope = zeroifnull(
        try_divide(covariance, weighted_mean(x * x) - weighted_mean(x) ** 2)
    )
    level = weighted_mean(y) - slope * weighted_mean(x)
    return scalar(smoothed, struct(level.alias("level"), slope.alias("slope")))

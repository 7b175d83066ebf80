"""Approximate aggregations using fixed-size, mergeable sketches.

Each task shuffles one sketch per group instead of raw rows, so shuffle cost does not grow with
group size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
    trunc,
    xxhash64,
)

from martwright.functions.calendar import to_day, start_of_month
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered
from martwright.marts.cohorts import filter_dated_purchases
from martwright.marts.rfm import MEASURES, QUINTILES, SCORES
from martwright.operators.frames import scalar
from martwright.sources.scratch import materialize

# 2^14 registers or hashes per distinct-count sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

DELIVERY_PERCENTILES = (50, 90, 99)


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers for each day."""
    return (
        filter_dated_purchases(orders)
        .groupBy(to_day(PURCHASED_AT).alias("date"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(_buyer_hash(), SKETCH_BITS).alias("buyers"),
        )
    )


def approx_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall by merging the daily sketches."""
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
        .drop("period")
    )


def approx_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per purchase month and customer state."""
    probabilities = [percentile / 100 for percentile in DELIVERY_PERCENTILES]
    quantiles = percentile_approx(
        "delivery_days_actual", probabilities, QUANTILE_ACCURACY
    )
    return (
        orders.filter(is_delivered() & isnotnull("delivery_days_actual"))
        .groupBy(start_of_month(PURCHASED_AT).alias("month"), "customer_state")
        .agg(
            count("*").alias("orders"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(DELIVERY_PERCENTILES)
            ),
        )
    )


def rfm_cutoffs(measures: DataFrame) -> DataFrame:
    """Return one row with four quintile cutoffs per measure, ordered from worst to best."""
    probabilities = [i / QUINTILES for i in range(1, QUINTILES)]

    def compute_cutoffs(measure: str) -> Column:
        quantiles = percentile_approx(
            _orient_measure(measure, col(measure)), probabilities, QUANTILE_ACCURACY
        )
        return transform(
            quantiles, lambda cutoff: _orient_measure(measure, cutoff)
        ).alias(measure)

    return measures.agg(*map(compute_cutoffs, MEASURES))


def approx_rfm_scores(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Score customers against newly computed or stored cutoffs.

    Scores start at 1 and increase by 1 for each cutoff surpassed. Equal values get equal scores.
    """
    with_cutoffs = measures.withColumn(
        "cutoffs", scalar(cutoffs, first(struct(*MEASURES)))
    )

    def compute_score(measure: str) -> Column:
        value = _orient_measure(measure, col(measure))
        thresholds = col("cutoffs")[measure]
        exceeded_flags = [
            value > _orient_measure(measure, thresholds[i])
            for i in range(QUINTILES - 1)
        ]
        return sum((flag.cast("long") for flag in exceeded_flags), start=lit(1))

    return with_cutoffs.withColumns(
        dict(zip(SCORES, map(compute_score, MEASURES)))
    ).drop("cutoffs")


def approx_best_sellers(sold_units: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all products with at least ``min_share`` of a month's units.

    False positives are possible, but none has less than half of ``min_share``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the units, here less
    than a tenth of ``min_share``. The filter threshold is 75% of ``min_share``, and the top-k size
    exceeds the number of products that can reach that threshold.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        sold_units.filter(isnotnull(PURCHASED_AT))
        .groupBy(start_of_month(PURCHASED_AT).alias("month"))
        .agg(count("*").alias("month_units"), top_products.alias("leaders"))
        .select(
            "month",
            "month_units",
            inline("leaders").alias("product_id", "units_estimate"),
        )
        .filter(col("units_estimate") >= col("month_units") * min_share * 0.75)
        .select("month", "product_id", "month_units", "units_estimate")
    )


def approx_category_overlap(sold_baskets: DataFrame) -> DataFrame:
    """Estimate the size of the buyer union and intersection for each category pair.

    Avoids a customer-level self-join by aggregating each category to one theta sketch and comparing
    the sketches pairwise. The category translation table bounds the number of sketches.
    """
    sketches = materialize(
        sold_baskets.filter(isnotnull(UNIQUE_CUSTOMER_KEY))
        .withColumn("category", explode("basket"))
        .groupBy("category")
        .agg(theta_sketch_agg(_buyer_hash(), SKETCH_BITS).alias("buyers"))
        .withColumn("position", row_number().over(Window.orderBy("category")))
    )
    preceding_positions = explode(sequence(lit(0), col("position") - 1))
    right_sketches = sketches.select("category", "buyers", preceding_positions).toDF(
        "category_b", "b", "position"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("category_a", "a", "position")
        .join(right_sketches, "position")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_estimate"),
            least(intersection_size, union_size).alias("both_estimate"),
        )
    )


def _buyer_hash() -> Column:
    # Hash the key because the sketches ignore empty strings.
    return xxhash64(UNIQUE_CUSTOMER_KEY)


def _orient_measure(measure: str, value: Column) -> Column:
    """Cast to double and negate recency so higher is better. Reapplying restores the sign."""
    return (
        0 - value.cast("double") if measure == "recency_days" else value.cast("double")
    )

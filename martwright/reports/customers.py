"""Customer lifecycle reports: retention, repeat purchases and lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    when,
    zeroifnull,
)

from martwright.functions import ColumnOrName
from martwright.functions.calendar import (
    SECONDS_PER_DAY,
    day_index,
    month_from_index,
    month_index,
    calendar_months_between,
    seconds_between,
)
from martwright.functions.ratios import mean, percent, percent_true, ratio
from martwright.functions.rules import (
    UNIQUE_CUSTOMER_KEY,
    PURCHASED_AT,
    arrived_late,
    is_delivered,
)
from martwright.marts import rfm
from martwright.marts.cohorts import filter_dated_purchases, filter_purchases
from martwright.operators.dedup import deduplicate
from martwright.operators.frames import over_global_window
from martwright.operators.ranking import top_per_group, with_ntiles
from martwright.operators.series import fill_gaps, with_age
from martwright.sources.scratch import materialize


def order_counts(orders: DataFrame) -> DataFrame:
    """Compute the cohort mart's ``total_orders`` per customer without requiring order amounts."""
    return (
        filter_purchases(orders)
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(count("*").alias("total_orders"))
    )


def repeat_rate(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count, repeat customer count and repeat rate."""
    return customers.agg(
        count("*").alias("customers"),
        count_if(_is_repeat_customer()).alias("repeat_customers"),
        percent_true(_is_repeat_customer()).alias("repeat_rate_pct"),
    )


def order_count_distribution(customers: DataFrame) -> DataFrame:
    """Return the number and percentage of customers for each order count."""
    # The global window is small: N orders yield fewer than sqrt(2N) distinct counts.
    counts = customers.groupBy("total_orders").agg(count("*").alias("customers"))
    return counts.withColumn(
        "customers_pct", percent("customers", over_global_window(F.sum("customers")))
    )


def retention_curve(cohort_activity: DataFrame) -> DataFrame:
    """Compute retention by months since first purchase, pooled across cohorts.

    A cohort is included at every month offset it has reached, even if it had no active customers.
    """
    cohort_months = cohort_activity.filter(isnotnull("activity_month")).withColumn(
        "age",
        calendar_months_between(
            "cohort_month", over_global_window(F.max("activity_month"))
        ),
    )
    is_first_month = col("month_offset") == 0
    offsets = when(is_first_month, sequence(lit(0), "age")).otherwise(
        array("month_offset")
    )
    active = when(col("offset") == col("month_offset"), col("active_customers"))
    return (
        cohort_months.withColumn("offset", explode(offsets))
        .groupBy("offset")
        .agg(
            count_if(is_first_month).alias("cohorts"),
            F.sum(when(is_first_month, col("cohort_size"))).alias("cohort_customers"),
            F.sum(active.otherwise(0)).alias("active_customers"),
        )
        .withColumnRenamed("offset", "month_offset")
        .withColumn("retention_pct", percent("active_customers", "cohort_customers"))
    )


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Return each segment's customer share, revenue share and mean lifetime value."""
    segment_totals = segments.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("monetary").alias("revenue"),
        mean("monetary").alias("avg_lifetime_value"),
    )
    return segment_totals.select(
        "segment",
        "customers",
        percent("customers", over_global_window(F.sum("customers"))).alias(
            "customers_pct"
        ),
        "revenue",
        percent("revenue", over_global_window(F.sum("revenue"))).alias("revenue_pct"),
        "avg_lifetime_value",
    )


def rfm_segment_migration(orders: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Count customer transitions between RFM segments over the last ``lookback_days``.

    Previous segments are recomputed from the orders placed up to the start of that period.
    Customers with no orders at that point get the ``from_segment`` label ``None``.
    """
    purchases = orders.filter(is_delivered()).select(
        UNIQUE_CUSTOMER_KEY, PURCHASED_AT, "order_total_value"
    )
    purchases_with_age = with_age(materialize(purchases), PURCHASED_AT)
    snapshots = {"now": lit(True), "then": col("age") >= lookback_days}
    customers = materialize(
        purchases_with_age.filter(isnotnull(UNIQUE_CUSTOMER_KEY))
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            *(
                struct(
                    F.min(when(in_snapshot, col("age"))).alias("recency_days"),
                    count_if(in_snapshot).alias("frequency"),
                    F.sum(when(in_snapshot, col("order_total_value"))).alias(
                        "monetary"
                    ),
                ).alias(snapshot)
                for snapshot, in_snapshot in snapshots.items()
            )
        )
    )
    sort_keys_by_score = {}
    for snapshot in snapshots:
        sort_keys = rfm.rfm_sort_keys(
            *(col(snapshot)[measure] for measure in rfm.MEASURES)
        )
        for score, sort_key in zip(rfm.SCORES, sort_keys):
            sort_keys_by_score[f"{score}_{snapshot}"] = when(
                col(snapshot)["frequency"] > 0, sort_key
            )
    current_segment, previous_segment = (
        rfm.segment(*(col(f"{score}_{snapshot}") for score in rfm.SCORES))
        for snapshot in snapshots
    )
    return (
        with_ntiles(customers, sort_keys_by_score, UNIQUE_CUSTOMER_KEY, rfm.QUINTILES)
        .groupBy(
            when(col("then.frequency") > 0, previous_segment)
            .otherwise("None")
            .alias("from_segment"),
            current_segment.alias("to_segment"),
        )
        .agg(count("*").alias("customers"), F.sum("now.monetary").alias("monetary"))
    )


def first_purchase_category(
    orders: DataFrame, baskets: DataFrame, min_customers: int = 1
) -> DataFrame:
    """Summarize order value and repeat purchases by the categories in a customer's first order."""
    # Purchase time is the first non-key column, so deduplication keeps the earliest order.
    purchases = filter_purchases(orders).select(
        UNIQUE_CUSTOMER_KEY, PURCHASED_AT, "order_id", "order_total_value"
    )
    first_orders = deduplicate(
        purchases, [UNIQUE_CUSTOMER_KEY], count_as="total_orders"
    )
    return (
        first_orders.join(baskets, "order_id")
        .withColumn("category", explode("basket"))
        .groupBy("category")
        .agg(
            count("*").alias("customers"),
            mean("order_total_value").alias("avg_first_order_value"),
            mean("total_orders").alias("avg_orders"),
            percent_true(_is_repeat_customer()).alias("repeat_rate_pct"),
        )
        .filter(col("customers") >= min_customers)
    )


def first_order_outcomes(
    orders: DataFrame, within_days: int, *extra_cols: ColumnOrName
) -> DataFrame:
    """Return each customer's first order with its ``age`` and a ``returned`` repurchase flag.

    The flag marks a second order within ``within_days``. It is null for first orders more recent
    than that, even if the customer has already reordered: counting only the early repeat buyers
    among recent customers would bias repeat rates upward.
    """
    purchases = materialize(
        filter_dated_purchases(orders).select(
            UNIQUE_CUSTOMER_KEY, PURCHASED_AT, "order_id", *extra_cols
        )
    )
    sort_cols = [PURCHASED_AT, "order_id"]
    first_two = top_per_group(
        with_age(purchases, PURCHASED_AT), [UNIQUE_CUSTOMER_KEY], sort_cols, 2
    )
    age = col("age")
    days_to_next_order = age - lead(age).over(
        Window.partitionBy(UNIQUE_CUSTOMER_KEY).orderBy(*sort_cols)
    )
    returned = when(
        age >= within_days, (days_to_next_order <= within_days).eqNullSafe(True)
    )
    return first_two.withColumn("returned", returned).filter("rank = 1").drop("rank")


def first_order_experience(orders: DataFrame, within_days: int = 180) -> DataFrame:
    """Compute the repeat rate by the first order's late-delivery flag and review score."""
    experience_cols = [arrived_late().alias("late_delivery"), "review_score"]
    return (
        first_order_outcomes(orders, within_days, *experience_cols)
        .filter(isnotnull("returned"))
        .groupBy("late_delivery", "review_score")
        .agg(
            count("*").alias("customers"),
            count_if("returned").alias("repeat_customers"),
            percent_true("returned").alias("repeat_rate_pct"),
        )
    )


def next_order_categories(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Summarize category transitions between customers' first and second orders."""
    purchases = filter_dated_purchases(orders).select(
        UNIQUE_CUSTOMER_KEY, PURCHASED_AT, "order_id"
    )
    first_two = top_per_group(
        purchases, [UNIQUE_CUSTOMER_KEY], [PURCHASED_AT, "order_id"], 2
    )
    first_two_with_count = first_two.withColumn(
        "taken", count("*").over(Window.partitionBy(UNIQUE_CUSTOMER_KEY))
    )
    next_order = lead(struct("basket", PURCHASED_AT)).over(
        Window.partitionBy(UNIQUE_CUSTOMER_KEY).orderBy("rank")
    )
    # Pre-aggregate customers with the same basket pair before exploding the categories.
    basket_pairs = (
        first_two_with_count.filter("taken = 2")
        .join(baskets, "order_id")
        .withColumn("second", next_order)
        .filter(isnotnull("second"))
        .groupBy(col("basket").alias("first"), col("second.basket").alias("next"))
        .agg(
            count("*").alias("persons"),
            F.sum(seconds_between(PURCHASED_AT, f"second.{PURCHASED_AT}")).alias(
                "seconds"
            ),
        )
    )
    transitions = (
        basket_pairs.withColumn("first_category", explode("first"))
        .select("*", posexplode("next").alias("position", "next_category"))
        .groupBy("first_category", "next_category")
        .agg(
            F.sum("persons").alias("customers"),
            F.sum(when(col("position") == 0, col("persons"))).alias("counted_once"),
            F.sum("seconds").alias("seconds"),
        )
    )
    first_category_customers = F.sum("counted_once").over(
        Window.partitionBy("first_category")
    )
    return transitions.select(
        "first_category",
        "next_category",
        "customers",
        percent("customers", first_category_customers).alias("share_pct"),
        ratio("seconds", col("customers") * SECONDS_PER_DAY).alias("avg_days_between"),
    )


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute cumulative GMV per acquired customer for each cohort and every month to date."""
    cohort_months = (
        _aggregate_buyer_months(filter_dated_purchases(orders))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy(UNIQUE_CUSTOMER_KEY))
        )
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            zeroifnull(F.sum("gmv")).alias("gmv"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("buyers").over(cohort_window)
    cumulative_gmv = F.sum("gmv").over(cohort_window)
    last_month = over_global_window(F.max("month"))
    filled = fill_gaps(
        cohort_months, ["cohort"], "month", zeroed=["orders", "gmv"], last=last_month
    )
    return filled.select(
        month_from_index("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).cast("long").alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "orders",
        "gmv",
        cumulative_gmv.alias("cumulative_gmv"),
        ratio(cumulative_gmv, cohort_size).alias("value_per_customer"),
    )


def new_and_returning_gmv(orders: DataFrame) -> DataFrame:
    """Split monthly buyers, orders and GMV into new, retained, reactivated and unknown."""
    previous_month = lag("month").over(
        Window.partitionBy(UNIQUE_CUSTOMER_KEY).orderBy("month")
    )
    buyer_type = (
        when(isnull(UNIQUE_CUSTOMER_KEY), "unknown")
        .when(previous_month.isNull(), "new")
        .when(previous_month == col("month") - 1, "retained")
        .otherwise("reactivated")
    )
    return (
        _aggregate_buyer_months(orders.filter(is_delivered() & isnotnull(PURCHASED_AT)))
        .withColumn("buyer_type", buyer_type)
        .groupBy(month_from_index("month").alias("month"), "buyer_type")
        .agg(
            count(UNIQUE_CUSTOMER_KEY).alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("gmv").alias("gmv"),
        )
    )


def repurchase_survival(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days until a customer's second order.

    Customers without a second order are right-censored at the latest purchase date in the data, so
    recent buyers count only for as long as they have been observed.
    """
    by_customer_day = filter_dated_purchases(orders).groupBy(
        UNIQUE_CUSTOMER_KEY, day_index(PURCHASED_AT).alias("day")
    )
    customer_window = Window.partitionBy(UNIQUE_CUSTOMER_KEY).orderBy("day")
    gap_days = when(col("count") > 1, 0).otherwise(
        lead("day").over(customer_window) - col("day")
    )
    duration_counts = (
        by_customer_day.count()
        .select(
            "day",
            gap_days.alias("gap"),
            lag("day").over(customer_window).isNull().alias("is_first"),
            F.max("day")
            .over(Window.partitionBy(UNIQUE_CUSTOMER_KEY))
            .alias("last_day"),
        )
        .filter("is_first")
        .groupBy("gap", when(isnull("gap"), col("day")).alias("waiting_since"))
        .agg(count("*").alias("persons"), F.max("last_day").alias("last_day"))
    )
    # The global windows below are small: at most two rows remain per calendar day.
    days = coalesce("gap", over_global_window(F.max("last_day")) - col("waiting_since"))
    life_table = (
        duration_counts.withColumn("days", days.cast("long"))
        .groupBy("days")
        .agg(
            F.sum("persons").alias("persons"),
            F.sum(when(isnotnull("gap"), col("persons")).otherwise(0)).alias(
                "returned"
            ),
        )
        .withColumn("at_risk", F.sum("persons").over(Window.orderBy(desc("days"))))
    )
    survival_probability = product(1 - ratio("returned", "at_risk")).over(
        Window.orderBy("days")
    )
    return life_table.select(
        "days",
        "at_risk",
        "returned",
        (col("persons") - col("returned")).alias("censored"),
        survival_probability.alias("not_returned_share"),
    )


def _is_repeat_customer() -> Column:
    return col("total_orders") > 1


def _aggregate_buyer_months(orders: DataFrame) -> DataFrame:
    """Aggregate orders and GMV by customer and month index to keep per-customer windows small."""
    return orders.groupBy(
        UNIQUE_CUSTOMER_KEY, month_index(PURCHASED_AT).alias("month")
    ).agg(count("*").alias("orders"), F.sum("order_total_value").alias("gmv"))

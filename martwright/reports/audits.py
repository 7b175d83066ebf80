"""Data quality audits and reconciliation checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lpad,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from martwright.functions.calendar import hours_between, start_of_month
from martwright.functions.ratios import percent
from martwright.functions.rules import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
)
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.schema import ZIP_LENGTH
from martwright.sources.scratch import materialize

# Maps each problem to its two timestamp columns, in their expected order.
TIMES_OUT_OF_ORDER = {
    "approved_before_purchase": (PURCHASED_AT, APPROVED_AT),
    "shipped_before_approval": (APPROVED_AT, SHIPPED_AT),
    "delivered_before_shipping": (SHIPPED_AT, DELIVERED_AT),
    "delivered_before_purchase": (PURCHASED_AT, DELIVERED_AT),
}

_ADDRESS = ("zip_code_prefix", "city", "state")


def gmv_inflation_audit(orders: DataFrame) -> DataFrame:
    """Compute how much reported GMV overstates true GMV in each month.

    ``orders`` must contain true amounts and the ``fanout`` factor.
    """
    fanout = col("fanout")
    reported_gmv = F.sum(col("order_total_value") * fanout)
    true_gmv = F.sum("order_total_value")
    return (
        orders.filter(is_delivered())
        .groupBy(start_of_month(PURCHASED_AT).alias("month"))
        .agg(
            count("*").alias("orders"),
            count_if(fanout > 1).alias("multiplied_orders"),
            reported_gmv.alias("reported_gmv"),
            true_gmv.alias("true_gmv"),
            (reported_gmv - true_gmv).alias("overstated_gmv"),
            percent(reported_gmv - true_gmv, true_gmv).alias("overstated_pct"),
        )
    )


def payment_reconciliation(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find orders whose payment and item totals differ, plus orphaned items and payments.

    The three tables are unioned and aggregated by order: one shuffle instead of two outer joins.
    """
    billed = zeroifnull("price") + zeroifnull("freight_value")
    entries = union_all(
        [
            orders.select("order_id", "order_status", lit(True).alias("known")),
            items.select("order_id", billed.alias("billed")),
            payments.select("order_id", zeroifnull("payment_value").alias("paid")),
        ]
    )
    difference = F.sum("paid") - F.sum("billed")
    finding = (
        when(count("known") == 0, "no_order")
        .when(F.sum("billed").isNull(), "no_items")
        .when(F.sum("paid").isNull(), "no_payment")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    order_totals = entries.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        F.sum("billed").alias("billed"),
        F.sum("paid").alias("paid"),
        difference.alias("difference"),
        finding.alias("finding"),
    )
    return order_totals.filter(isnotnull("finding"))


def order_timeline_audit(orders: DataFrame) -> DataFrame:
    """Flag timestamps that conflict with each other or the status, one row per order and problem."""

    def build_check(
        problem: str, condition: Column, hours: Column | None = None
    ) -> Column:
        gap = lit(hours).cast("double")
        return when(
            condition, struct(lit(problem).alias("problem"), gap.alias("hours_early"))
        )

    delivered = is_delivered().eqNullSafe(True)
    has_delivery_time = isnotnull(DELIVERED_AT)
    findings = array(
        build_check("no_purchase_time", isnull(PURCHASED_AT)),
        build_check("delivered_without_time", delivered & ~has_delivery_time),
        build_check("time_without_delivered", has_delivery_time & ~delivered),
        *(
            build_check(
                problem, col(later) < col(earlier), hours_between(later, earlier)
            )
            for problem, (earlier, later) in TIMES_OUT_OF_ORDER.items()
        ),
    )
    return (
        orders.select("order_id", "order_status", inline(findings))
        .filter(isnotnull("problem"))
        .select("order_id", "problem", "order_status", "hours_early")
    )


def address_audit(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return likely misspelled address values with a ``suggested`` correction and account counts.

    Other jobs match strings exactly, so a lowercase state becomes a separate market and a zip
    prefix missing its leading zeros matches no location. Cities are compared within each state,
    ignoring case, accents and extra whitespace, and the most frequent spelling is suggested.
    """
    addresses = materialize(
        union_all(
            accounts.selectExpr(
                *(f"{entity}_{field} AS {field}" for field in _ADDRESS), f"1 {entity}s"
            )
            for entity, accounts in {"customer": customers, "seller": sellers}.items()
        )
        .groupBy(*_ADDRESS)
        .agg(*_account_counts())
    )
    zip_prefix = trim("zip_code_prefix")
    clean_city = trim(regexp_replace("city", r"\s+", " "))
    can_zero_pad = zip_prefix.rlike(rf"\A\d{{1,{ZIP_LENGTH}}}\z")
    normalized = addresses.withColumns(
        {
            "right_zip_code_prefix": when(
                can_zero_pad, lpad(zip_prefix, ZIP_LENGTH, "0")
            ),
            "right_state": upper(trim("state")),
            "spaced": clean_city,
            "town": collate(clean_city, "UNICODE_CI_AI"),
        }
    )
    city_key = ["right_state", "town"]
    spellings = normalized.groupBy(*city_key, "spaced").agg(
        expr("-sum(customers + sellers) AS rarity")
    )
    canonical = spellings.groupBy(*city_key).agg(
        expr("min(struct(rarity, spaced)).spaced AS right_city")
    )
    suggestions = [
        struct(
            lit(field).alias("part"),
            col(field).alias("written"),
            col(f"right_{field}").alias("suggested"),
        )
        for field in _ADDRESS
    ]
    return (
        lookup_join(normalized, canonical, city_key, nulls_match=True)
        .select("customers", "sellers", inline(array(*suggestions)))
        .filter("written <> suggested")
        .groupBy("part", "written", "suggested")
        .agg(*_account_counts())
    )


def _account_counts() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in ("customers", "sellers")]

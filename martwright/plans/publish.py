"""Publish the standard reports and dashboard datasets from the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from martwright import layers
from martwright.functions.calendar import calendar_months_between
from martwright.functions.ratios import mean, percent, percent_true
from martwright.functions.rules import (
    UNIQUE_CUSTOMER_KEY,
    is_delivered,
    is_on_time,
    mean_delivery_days,
)
from martwright.marts.marketplace import AmountMode, Marketplace
from martwright.marts.products import join_product_category, category_baskets
from martwright.operators.frames import over_global_window, table_row_counts, union_all
from martwright.operators.joins import lookup_join
from martwright.plans.rebuild import (
    CONTROL_COLUMNS,
    rebuild_marts,
    get_stored_amounts_mode,
)
from martwright.reports import campaigns, customers, fulfilment, geography, sales
from martwright.schema import ITEMS
from martwright.sources.scratch import new_scratch_path, scratch_scope
from martwright.sources.store import Snapshot, Store, open_layer, resolve_warehouse_root

# Maps each headline metric to its source: (report, column, row filter).
HEADLINE_METRICS = {
    "customers": ("repeat_rate", "customers", "true"),
    "repeat_rate_pct": ("repeat_rate", "repeat_rate_pct", "true"),
    "month_1_retention_pct": ("retention_curve", "retention_pct", "month_offset = 1"),
    "at_risk_revenue_pct": (
        "rfm_segment_summary",
        "revenue_pct",
        "segment = 'At Risk'",
    ),
    "approved_pct": ("funnel_summary", "pct_of_created", "stage = 'approved'"),
    "delivered_pct": ("funnel_summary", "pct_of_created", "stage = 'delivered'"),
    "avg_freight": ("delivery_kpis", "avg_freight", "true"),
    "freight_share_pct": ("delivery_kpis", "freight_share_pct", "true"),
    "on_time_pct": ("delivery_kpis", "on_time_pct", "true"),
    "avg_delivery_days": ("delivery_kpis", "avg_delivery_days", "true"),
}


def build_standard_reports(marts: Snapshot, items: DataFrame) -> dict[str, DataFrame]:
    """Build the ten standard reports from one snapshot of the marts and its source order items."""
    orders = marts.read("orders_enriched")
    customer_cohorts = marts.read("customer_cohorts")
    baskets = category_baskets(
        join_product_category(items, marts.read("products_enriched"))
    )
    return {
        "repeat_rate": customers.repeat_rate(customer_cohorts),
        "retention_curve": customers.retention_curve(marts.read("cohort_activity")),
        "order_count_distribution": customers.order_count_distribution(
            customer_cohorts
        ),
        "rfm_segment_summary": customers.rfm_segment_summary(
            marts.read("rfm_segments")
        ),
        "first_purchase_category": customers.first_purchase_category(orders, baskets),
        "funnel_summary": fulfilment.funnel_summary(marts.read("order_funnel")),
        "top_categories": sales.top_categories(marts.read("category_performance")),
        "delivery_kpis": fulfilment.delivery_kpis(orders),
        "rating_by_delivery_time": fulfilment.rating_by_delivery_time(orders),
        "top_states": geography.top_states(marts.read("unit_economics")),
    }


def extract_headline_metrics(reports: Snapshot) -> DataFrame:
    """Return one ``metric``/``value`` row per headline; the value is null if no report row matches."""
    return union_all(
        reports.read(report)
        .filter(row_filter)
        .select(
            lit(metric).alias("metric"), F.max(column).cast("double").alias("value")
        )
        for metric, (report, column, row_filter) in HEADLINE_METRICS.items()
    )


def dashboards(marts: Snapshot, items: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Build the datasets for each dashboard. All are small enough for a chart to load in full."""
    reports = build_standard_reports(marts, items)
    segments = marts.read("rfm_segments")

    def get_datasets(*names: str) -> dict[str, DataFrame]:
        return {
            name: reports[name] if name in reports else marts.read(name)
            for name in names
        }

    return {
        "executive": {
            "key_figures": _compute_kpis(marts.read("orders_enriched")),
            "monthly_overview": _build_monthly_overview(marts),
            **get_datasets("weekly_metrics", "top_states"),
        },
        "customer": {
            "rfm_grid": segments.groupBy("r_score", "f_score").agg(
                count("*").alias("customers"),
                mean("monetary").alias("avg_lifetime_value"),
            ),
            "reactivation_potential": campaigns.reactivation_potential(segments),
            **get_datasets(
                "repeat_rate", "order_count_distribution", "rfm_segment_summary"
            ),
            **get_datasets(
                "cohort_activity", "retention_curve", "first_purchase_category"
            ),
        },
        "product_and_operations": {
            "category_overview": marts.read("category_performance").withColumn(
                "revenue_pct", percent("revenue", over_global_window(F.sum("revenue")))
            ),
            **get_datasets("top_categories", "funnel_summary", "unit_economics"),
            **get_datasets(
                "delivery_kpis", "rating_by_delivery_time", "satisfaction_metrics"
            ),
        },
    }


@scratch_scope()
def publish_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    amounts: AmountMode = "reported",
) -> DataFrame:
    """Atomically overwrite the ten standard reports and return the headline metrics.

    Builds the marts first unless ``source`` is a warehouse with up-to-date marts in this
    ``amounts`` mode. Stored marts in the other mode are left unchanged.
    """
    root = resolve_warehouse_root(spark, target)
    reports = build_standard_reports(
        *_load_marts_and_items(spark, source, root, amounts)
    )
    with open_layer(spark, root, layers.REPORTS).transaction() as layer:
        layer.replace_all(reports)
    return extract_headline_metrics(layer)


@scratch_scope()
def dashboard_datasets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    amounts: AmountMode = "reported",
) -> DataFrame:
    """Atomically overwrite the datasets for all three dashboards and return their row counts.

    Builds the marts first unless ``source`` is a warehouse with up-to-date marts in this
    ``amounts`` mode. Stored marts in the other mode are left unchanged.
    """
    root = resolve_warehouse_root(spark, target)
    datasets_by_dashboard = dashboards(
        *_load_marts_and_items(spark, source, root, amounts)
    )
    with open_layer(spark, root, layers.DASHBOARDS).transaction() as layer:
        stored = layer.replace_all(
            {
                name: df
                for datasets in datasets_by_dashboard.values()
                for name, df in datasets.items()
            }
        )
    return union_all(
        table_row_counts({name: stored[name] for name in datasets}).select(
            lit(dashboard).alias("dashboard"),
            col("table_name").alias("dataset"),
            "row_count",
        )
        for dashboard, datasets in datasets_by_dashboard.items()
    )


def _load_marts_and_items(
    spark: SparkSession, source: str, root: str, amounts: AmountMode
) -> tuple[Snapshot, DataFrame]:
    market = Marketplace.open(spark, source)
    analytics = open_layer(spark, root, layers.ANALYTICS)
    marts = market.current_marts(*CONTROL_COLUMNS, amounts=amounts)
    if marts is None:
        if get_stored_amounts_mode(analytics) not in (None, amounts):
            analytics = Store(spark, new_scratch_path(spark))
        marts = rebuild_marts(market, analytics, fanout=amounts == "reported")
    return marts, market.table(ITEMS, "product_id")


def _compute_kpis(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered()).agg(
        count("*").alias("orders"),
        count_distinct(UNIQUE_CUSTOMER_KEY).alias("customers"),
        F.sum("order_total_value").alias("gmv"),
        mean("order_total_value").alias("avg_order_value"),
        mean("review_score").alias("avg_review_score"),
        percent_true(is_on_time()).alias("on_time_pct"),
        mean_delivery_days().alias("avg_delivery_days"),
    )


def _build_monthly_overview(marts: Snapshot) -> DataFrame:
    """Combine sales, month-over-month growth, completion rate and satisfaction by calendar month."""
    months = marts.read("monthly_metrics").filter(isnotnull("month"))
    months = lookup_join(
        months, marts.read("order_funnel").select("month", "completion_rate"), "month"
    )
    ratings = marts.read("satisfaction_metrics").select("month", "avg_score", "nps")
    prev_row = lag(struct("month", "gmv")).over(Window.orderBy("month"))
    prev_gmv = when(
        calendar_months_between(prev_row["month"], "month") == 1, prev_row["gmv"]
    )
    growth = percent(col("gmv") - prev_gmv, prev_gmv)
    return lookup_join(months, ratings, "month").withColumn("gmv_growth_pct", growth)

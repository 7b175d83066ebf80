"""Rebuild the ``analytics`` layer, or fully refresh the warehouse from CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright import layers
from martwright.marts import cohorts, funnel, operations, periods, products, rfm
from martwright.marts.marketplace import AmountMode, Marketplace
from martwright.operators.frames import table_row_counts
from martwright.plans.load import load_with_quarantine
from martwright.schema import ITEMS, ORDERS, RAW_TABLES, Table
from martwright.session import run_concurrently
from martwright.sources.csv_files import read_typed_csv
from martwright.sources.scratch import scratch_scope
from martwright.sources.staging import paths_by_table, staged_path
from martwright.sources.store import Snapshot, Store, open_layer, resolve_warehouse_root

# Maps every mart to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "orders_enriched": "order_total_value",
    "products_enriched": "product_weight_g",
    "daily_metrics": "gmv",
    "weekly_metrics": "gmv",
    "monthly_metrics": "gmv",
    "customer_cohorts": "total_spent",
    "cohort_activity": "active_customers",
    "order_funnel": "orders_created",
    "rfm_segments": "monetary",
    "category_performance": "total_gmv",
    "unit_economics": "contribution_margin",
    "satisfaction_metrics": "reviews_total",
}


@scratch_scope()
def rebuild_marts(market: Marketplace, store: Store, fanout: bool = True) -> Snapshot:
    """Atomically overwrite all twelve marts, using true amounts if ``fanout`` is disabled.

    The two enriched tables are written first, then read back to build the downstream marts.
    """
    with store.transaction() as marts:

        def write_marts(builders: dict[str, Callable[[], DataFrame]]) -> None:
            run_concurrently(
                store.spark,
                lambda name: marts.replace(name, builders[name]()),
                builders,
            )

        write_marts(
            {
                "orders_enriched": lambda: market.orders_enriched(fanout),
                "products_enriched": market.products_enriched,
                "order_funnel": lambda: funnel.order_funnel(market.table(ORDERS)),
            }
        )
        orders = marts.read("orders_enriched")
        items = products.join_product_category(
            market.table(ITEMS), marts.read("products_enriched")
        )
        totals = products.category_totals(items)
        write_marts(
            {
                "rfm_segments": lambda: rfm.rfm_segments(orders),
                "daily_metrics": lambda: periods.daily_metrics(orders),
                "weekly_metrics": lambda: periods.weekly_metrics(orders),
                "monthly_metrics": lambda: periods.monthly_metrics(orders),
                "customer_cohorts": lambda: cohorts.customer_cohorts(orders),
                "cohort_activity": lambda: cohorts.cohort_activity(orders),
                "category_performance": lambda: products.category_performance(
                    totals, orders
                ),
                "unit_economics": lambda: operations.unit_economics(orders),
                "satisfaction_metrics": lambda: operations.satisfaction_metrics(orders),
            }
        )
        amounts = "reported" if fanout else "true"
        marts.marks.update(dict.fromkeys(CONTROL_COLUMNS, market.provenance(amounts)))
        marts.marks["amounts"] = amounts
    return store.snapshot()


def get_stored_amounts_mode(analytics: Store) -> AmountMode | None:
    """Return the amounts mode of the layer's last rebuild, or None if it was never rebuilt."""
    return analytics.snapshot().marks.get("amounts")


def build_marts(
    spark: SparkSession, source: str, target: str | None = None, *, fanout: bool = True
) -> DataFrame:
    """Rebuild all twelve marts and return a row count and a control total for each."""
    store = open_layer(spark, target, layers.ANALYTICS)
    marts = rebuild_marts(Marketplace.open(spark, source), store, fanout)
    counts = table_row_counts(
        {name: marts.read(name) for name in CONTROL_COLUMNS}, CONTROL_COLUMNS
    )
    return counts.withColumnsRenamed({"table_name": "mart", "total": "control_total"})


@scratch_scope()
def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    fanout: bool = True,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the warehouse from nine CSV exports: the validated raw tables, then the marts.

    ``files`` overrides the file or directory path for any table; the others are read from
    ``<source>/<staging table>.csv``. A malformed record fails the run before anything is
    overwritten, reporting its file and line. An interrupted run is safe to retry. Returns the row
    count of every stored table and the GMV of the three period marts.
    """
    root = resolve_warehouse_root(spark, target)
    paths = paths_by_table(files or {})

    def stage_table(table: Table) -> DataFrame:
        path = paths.get(table) or staged_path(source, table, "csv")
        return read_typed_csv(spark, path, table.struct)

    staged = dict(zip(RAW_TABLES, run_concurrently(spark, stage_table, RAW_TABLES)))
    raw_store = open_layer(spark, root, layers.RAW)
    load_with_quarantine(staged.__getitem__, raw_store)
    raw = raw_store.snapshot()
    analytics = open_layer(spark, root, layers.ANALYTICS)
    marts = rebuild_marts(Marketplace.loaded(raw), analytics, fanout)
    gmv_columns = {
        name: column for name, column in CONTROL_COLUMNS.items() if column == "gmv"
    }
    return build_table_inventory(raw, marts, gmv_columns).withColumnRenamed(
        "total", "gmv"
    )


def build_table_inventory(
    raw: Snapshot, marts: Snapshot, sum_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``layer``, ``table_name``, ``row_count`` and an optional ``total`` for all 21 tables."""
    tables = {table.name: raw.read(table.name) for table in RAW_TABLES}
    tables |= {name: marts.read(name) for name in CONTROL_COLUMNS}
    is_mart = col("table_name").isin(*CONTROL_COLUMNS)
    layer = when(is_mart, layers.ANALYTICS).otherwise(layers.RAW)
    return table_row_counts(tables, sum_columns).select(layer.alias("layer"), "*")

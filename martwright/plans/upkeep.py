"""Apply incremental changes to a loaded warehouse: new batches, order updates and deletes.

Each job atomically updates the raw tables in ``target``, then rebuilds the marts in their existing
amounts mode. Runs are cumulative, and a run interrupted at any point is safe to retry. A target
without raw tables is first loaded from the staging tables in ``source``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.operators.frames import union_all
from martwright.plans import edits
from martwright.plans.load import summarize_load, load_raw_layer
from martwright.plans.rebuild import (
    CONTROL_COLUMNS,
    build_table_inventory,
    rebuild_marts,
    get_stored_amounts_mode,
)
from martwright.plans.stage import REJECTED, stage_files, stage_records
from martwright.schema import (
    CSV_RECORDS,
    DELETE_REQUESTS,
    ORDER_UPDATES,
    ORDERS,
    RAW_TABLES,
)
from martwright.sources.scratch import keeps_only_result
from martwright.sources.staging import is_staged, paths_by_table, read_staged
from martwright.sources.store import Store, open_layer, resolve_warehouse_root

# Maps each count column in the change report to the row outcomes it includes.
_OUTCOME_COUNTS = {
    "inserted_rows": ("inserted",),
    "updated_rows": ("updated", "nulled"),
    "quarantined_rows": ("quarantined",),
    "deleted_rows": ("deleted", "cascaded"),
    "refused_deletes": ("refused",),
}


@keeps_only_result
def append_csv_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a CSV batch to a warehouse, keeping existing rows on conflict, and rebuild the marts.

    The batch is read from ``files`` (paths for any of the nine tables) if given, otherwise from the
    CSV records in ``source``. A file with malformed records is rejected entirely, and those records
    go to ``rejected_records``. Returns the row count of every stored table, a control total for
    each mart, and this batch's load summary for each raw table.
    """
    root = resolve_warehouse_root(spark, target)
    store = _prepare_raw_layer(spark, source, root)
    if files:
        staged = stage_files(spark, paths_by_table(files))
    else:
        staged, _ = stage_records(read_staged(spark, source, CSV_RECORDS))
    with store.transaction() as raw:
        edits.append_new_rows(raw, REJECTED, staged.rejected)
        routed = edits.insert_rows(raw, staged.tables)
    load_summary = union_all(summarize_load(df, table) for table, df in routed.items())
    return _rebuild_and_report(store, root, load_summary)


@keeps_only_result
def apply_warehouse_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge order changes into a warehouse, apply deletes and rebuild the marts.

    ``source`` contains the change feed, the delete requests or both. After the merge, quarantined
    items, payments and reviews whose order now exists are reprocessed; deletes run last. Returns
    the row count of every stored table, a control total for each mart, and this run's change
    counts for each raw table.
    """
    has_feed, has_requests = (
        is_staged(spark, source, t) for t in (ORDER_UPDATES, DELETE_REQUESTS)
    )
    if not (has_feed or has_requests):
        raise FileNotFoundError(
            f"{source} holds neither order updates nor delete requests"
        )
    root = resolve_warehouse_root(spark, target)
    store = _prepare_raw_layer(spark, source, root)
    outcomes = []
    with store.transaction() as raw:
        if has_feed:
            merged = edits.merge_orders(raw, read_staged(spark, source, ORDER_UPDATES))
            outcomes.append(merged.select(lit(ORDERS.name), "merge_action"))
        for table, released in edits.reprocess_quarantined(raw).items():
            outcomes.append(released.select(lit(table.name), lit("inserted")))
        if has_requests:
            deleted = edits.delete_rows(
                raw, read_staged(spark, source, DELETE_REQUESTS)
            )
            raw_names = {table.staging_name: table.name for table in RAW_TABLES}
            outcomes.append(deleted.select("table_name", "outcome").replace(raw_names))
    events = union_all(df.toDF("table_name", "outcome") for df in outcomes)
    counts = events.groupBy("table_name").agg(
        *(
            count_if(events.outcome.isin(*values)).alias(name)
            for name, values in _OUTCOME_COUNTS.items()
        )
    )
    is_raw = col("layer") == layers.RAW
    report = _rebuild_and_report(store, root, counts)
    filled_counts = {name: when(is_raw, zeroifnull(name)) for name in _OUTCOME_COUNTS}
    return report.withColumns(filled_counts)


def _prepare_raw_layer(spark: SparkSession, source: str, root: str) -> Store:
    store = open_layer(spark, root, layers.RAW)
    if ORDERS.name not in store.snapshot():
        load_raw_layer(spark, source, root)
    return store


def _rebuild_and_report(store: Store, root: str, counts: DataFrame) -> DataFrame:
    raw = store.snapshot()
    analytics = open_layer(store.spark, root, layers.ANALYTICS)
    marts = rebuild_marts(
        Marketplace.loaded(raw), analytics, get_stored_amounts_mode(analytics) != "true"
    )
    inventory = build_table_inventory(raw, marts, CONTROL_COLUMNS).withColumnRenamed(
        "total", "control_total"
    )
    return inventory.join(counts, "table_name", "left").select(
        *inventory.columns, *counts.columns[1:]
    )

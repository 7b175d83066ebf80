"""Insert, merge and delete rows in the ``raw`` layer while enforcing every constraint.

Each function runs inside a transaction on that layer and rewrites only the tables it changes.
Operations are idempotent: replaying a change leaves the raw and quarantine tables unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from martwright import layers
from martwright.operators.dedup import find_new_rows, has_non_null_key
from martwright.operators.deletes import delete_with_references
from martwright.operators.frames import collect_distinct_values
from martwright.operators.integrity import with_violations
from martwright.operators.joins import lookup_join, semi_join
from martwright.operators.merge import latest_per_key, replace_rows
from martwright.plans.load import ORDER_VERSIONS, build_load_candidates
from martwright.schema import (
    FEED_VERSION,
    ITEMS,
    KEYED_TABLES,
    LOAD_LEVELS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.staging import is_staged, read_staged
from martwright.sources.store import (
    PARTITION_COLUMN,
    Snapshot,
    Store,
    Transaction,
    open_layer,
)

DELETE_OUTCOMES = "delete_outcomes"


def resolve_raw_layer(
    spark: SparkSession, source: str, target: str | None
) -> Store | None:
    """Return the raw layer at ``target``, which defaults to ``source``, or None if not loaded."""
    raw_layer = open_layer(spark, target or source, layers.RAW)
    return raw_layer if ORDERS.name in raw_layer.snapshot() else None


def read_changes(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the staged change feed or delete requests, which are never stored in a warehouse."""
    if not is_staged(spark, folder, table):
        raise FileNotFoundError(
            f"{folder} holds no {table.staging_name}; name their folder in the option 'changes'"
        )
    return read_staged(spark, folder, table)


def insert_rows(
    txn: Transaction, incoming: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Insert staged rows into any raw table using the load rules. Existing rows are never updated.

    Returns each table's candidate rows, with ``part`` set to the destination raw or quarantine
    table, or null if the key already exists.
    """

    def read_incoming(table: Table) -> DataFrame:
        return incoming[table] if table in incoming else txn.read(table.name).limit(0)

    def insert_into_table(table: Table) -> DataFrame:
        candidates = materialize(build_load_candidates(read_incoming, table))
        join_keys = table.key or table.columns
        existing = semi_join(
            txn.read(table.name), candidates, table.key or table.required
        )
        flagged = lookup_join(
            _validate_rows(txn, candidates, table),
            existing.select(*join_keys, lit(True).alias("stored")),
            join_keys,
            nulls_match=True,
        )
        is_new = isnull("stored")
        destination = when(isnull("reason"), table.name).otherwise(
            table.quarantine_name
        )
        # A category backfilled from the products is not a candidate if it already exists.
        eligible = flagged.filter(is_new | (col("copies") > 0))
        routed = materialize(
            eligible.withColumn(PARTITION_COLUMN, when(is_new, destination))
        )
        _append(txn, table, routed.filter(col(PARTITION_COLUMN) == table.name))
        _quarantine(
            txn, table, routed.filter(col(PARTITION_COLUMN) == table.quarantine_name)
        )
        return routed

    routed_by_table = {}
    for level in LOAD_LEVELS:
        routed_by_table.update(
            zip(level, run_concurrently(txn.spark, insert_into_table, level))
        )
    return routed_by_table


def merge_orders(txn: Transaction, feed: DataFrame) -> DataFrame:
    """Upsert the latest change record for each order, unless it violates a constraint.

    Returns the ``merge_action`` for each ``order_id`` with a new record: inserted, updated,
    unchanged or quarantined. Versions are tracked across runs, so a late-arriving record cannot
    overwrite a newer one or restore a deleted order. Quarantined records are revalidated on replay.
    """
    updates = latest_per_key(
        feed.filter(has_non_null_key(ORDERS.key)), ORDERS.key, FEED_VERSION
    )
    if ORDER_VERSIONS in txn:
        seen_versions = (
            semi_join(txn.read(ORDER_VERSIONS), feed, ORDERS.key)
            .groupBy("order_id")
            .agg(F.max(struct(*FEED_VERSION, "applied")).alias("seen"))
        )
        is_newer = struct(*FEED_VERSION, lit(True).alias("applied")) > col("seen")
        updates = updates.join(seen_versions, "order_id", "left").filter(
            isnull("seen") | is_newer
        )
    updates = materialize(updates)
    row_struct = struct(*ORDERS.columns)
    existing = semi_join(txn.read(ORDERS.name), updates, ORDERS.key)
    action = (
        when(isnotnull("reason"), "quarantined")
        .when(isnull("previous"), "inserted")
        .when(row_struct.eqNullSafe(col("previous")), "unchanged")
        .otherwise("updated")
    )
    classified = materialize(
        _validate_rows(txn, updates, ORDERS)
        .join(
            existing.select("order_id", row_struct.alias("previous")),
            "order_id",
            "left",
        )
        .select(*FEED_VERSION, *ORDERS.columns, "reason", action.alias("merge_action"))
    )
    upserts = classified.filter("merge_action IN ('inserted', 'updated')")
    if upserts.filter("merge_action = 'updated'").isEmpty():
        _append(txn, ORDERS, upserts)
    else:
        merged = replace_rows(txn.read(ORDERS.name), upserts, ORDERS.key)
        txn.replace(ORDERS.name, _sort_for_write(merged, ORDERS))
    _quarantine(txn, ORDERS, classified.filter(isnotnull("reason")))
    is_applied = isnull("reason").alias("applied")
    txn.append(ORDER_VERSIONS, classified.select("order_id", *FEED_VERSION, is_applied))
    return classified.select("order_id", "merge_action")


def reprocess_quarantined(txn: Transaction) -> dict[Table, DataFrame]:
    """Load and return the quarantined items, payments and reviews that now pass validation."""

    def reprocess_table(table: Table) -> DataFrame:
        quarantined = txn.read(table.quarantine_name)
        valid = (
            _validate_rows(txn, quarantined.drop("reason"), table)
            .filter(isnull("reason"))
            .drop("reason")
        )
        # Materialize the valid rows so Spark knows their size and avoids shuffling the table's keys.
        recovered = materialize(
            find_new_rows(materialize(valid), table.key, txn.read(table.name))
        )
        if _append(txn, table, recovered):
            remaining = lookup_join(
                quarantined, recovered, table.columns, "left_anti", nulls_match=True
            )
            txn.replace(table.quarantine_name, remaining)
        return recovered

    child_tables = (ITEMS, PAYMENTS, REVIEWS)
    return dict(
        zip(child_tables, run_concurrently(txn.spark, reprocess_table, child_tables))
    )


def delete_rows(txn: Transaction, requests: DataFrame) -> DataFrame:
    """Apply delete requests to a layer's tables, and store and return each row's outcome."""
    tables = {
        table: txn.read(table.name).select(*table.columns) for table in KEYED_TABLES
    }
    result = delete_with_references(tables, requests)
    outcomes = txn.replace(DELETE_OUTCOMES, result.outcomes)
    changed_tables = collect_distinct_values(
        outcomes.filter("outcome <> 'refused'"), col("table_name")
    )
    txn.replace_all(
        {
            table.name: _sort_for_write(df, table)
            for table, df in result.tables.items()
            if table.staging_name in changed_tables
        }
    )
    return outcomes


def append_new_rows(txn: Transaction, table_name: str, df: DataFrame) -> None:
    """Append only the rows that are not already in the table, so that reruns are idempotent."""
    txn.append(
        table_name, df.exceptAll(txn.read(table_name)) if table_name in txn else df
    )


def _validate_rows(snapshot: Snapshot, df: DataFrame, table: Table) -> DataFrame:
    def read_referenced_rows(parent: Table) -> DataFrame:
        return semi_join(snapshot.read(parent.name), df, parent.key)

    return with_violations(df, table, read_referenced_rows)


def _append(txn: Transaction, table: Table, df: DataFrame) -> bool:
    if df.isEmpty():
        return False
    txn.append(table.name, _sort_for_write(df, table))
    return True


def _quarantine(txn: Transaction, table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        append_new_rows(txn, table.quarantine_name, df.select(*table.columns, "reason"))


def _sort_for_write(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*table.columns).sortWithinPartitions(
        *(table.searched_by or table.key)
    )

"""Load source data into the ``raw`` layer: nine deduplicated tables that satisfy every constraint.

There are two policies for constraint violations. The default load quarantines invalid rows, while
the strict load rejects the entire batch. In both cases, the nine tables are replaced atomically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.operators import frames, integrity
from martwright.operators.dedup import (
    backfill_dimension,
    dedup_rows,
    has_non_null_key,
    deduplicate_stored,
)
from martwright.schema import CATEGORIES, LOAD_LEVELS, PRODUCTS, RAW_TABLES, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.store import (
    PARTITION_COLUMN,
    Snapshot,
    Store,
    Transaction,
    open_layer,
)

# Maps each count column in the strict load's report to its violation type.
_VIOLATION_COUNTS = {
    "null_rows": integrity.NULL,
    "too_long_rows": integrity.TOO_LONG,
    "bad_score_rows": integrity.OUT_OF_RANGE,
    "orphan_rows": integrity.ORPHAN,
}

# Tracks the change feed versions already processed for the raw orders. A full load resets it.
ORDER_VERSIONS = "order_versions"

Reader = Callable[[Table], DataFrame]


def build_load_candidates(read_table: Reader, table: Table) -> DataFrame:
    """Return the rows to load: one per key, all rows with a null key, and backfilled categories.

    ``copies`` is the number of staged rows that each row represents, or 0 for a backfilled category.
    """
    staged = read_table(table)
    if not table.key:
        return dedup_rows(staged, count_as="copies")
    deduplicated = deduplicate_stored(staged, table.key, count_as="copies")
    if table == CATEGORIES:
        backfilled = backfill_dimension(deduplicated, read_table(PRODUCTS), *table.key)
        deduplicated = backfilled.withColumn("copies", zeroifnull("copies")).drop(
            "backfilled"
        )
    return deduplicated.unionByName(
        staged.filter(~has_non_null_key(table.key)).withColumn("copies", lit(1))
    )


def load_with_quarantine(read_table: Reader, store: Store) -> DataFrame:
    """Replace the raw and quarantine tables, and return counts that reconcile every staged row.

    Parent tables are validated first, so the children of a quarantined row are quarantined too.
    """
    with store.transaction() as txn:
        txn.drop(ORDER_VERSIONS)

        def load_table(table: Table) -> DataFrame:
            validated = _validate_rows(
                txn,
                build_load_candidates(read_table, table),
                table,
                keys_from=read_table(table),
            )
            destination = when(isnull("reason"), table.name).otherwise(
                table.quarantine_name
            )
            return summarize_load(
                _write_with_quarantine(
                    txn, table, validated.withColumn(PARTITION_COLUMN, destination)
                ),
                table,
            )

        summaries = [
            summary
            for level in LOAD_LEVELS
            for summary in run_concurrently(store.spark, load_table, level)
        ]
    return frames.union_all(summaries)


def load_all_or_nothing(read_table: Reader, store: Store) -> DataFrame:
    """Replace the raw tables only if every candidate is valid. Always return the violation counts.

    Uses write-audit-publish: candidates are written once, validated as written, and published only
    if they pass.
    """
    with store.transaction() as txn:
        txn.drop(ORDER_VERSIONS)

        def write_candidates(table: Table) -> None:
            candidates = build_load_candidates(read_table, table).withColumns(
                {PARTITION_COLUMN: lit(table.name), "reason": lit(None).cast("string")}
            )
            _write_with_quarantine(txn, table, candidates)

        def count_violations(table: Table) -> DataFrame:
            return _validate_rows(txn, txn.read(table.name), table).select(
                lit(table.name).alias("table_name"),
                count("*").alias("candidate_rows"),
                *(
                    count_if(integrity.has_violation(violation)).alias(name)
                    for name, violation in _VIOLATION_COUNTS.items()
                ),
                (count("reason") == 0).alias("passes"),
            )

        run_concurrently(store.spark, write_candidates, RAW_TABLES)
        report = materialize(frames.union_all(map(count_violations, RAW_TABLES)))
        if not report.filter("NOT passes").isEmpty():
            txn.abandon()
    return report.withColumn("published", lit(not txn.abandoned))


def load_raw_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load source data into the raw layer, quarantining invalid rows, and report the row counts."""
    read_table = Marketplace.open(spark, source).read
    return load_with_quarantine(read_table, open_layer(spark, target, layers.RAW))


def load_raw_layer_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load source data only if it is valid after deduplication, and report any violations."""
    read_table = Marketplace.open(spark, source).read
    return load_all_or_nothing(read_table, open_layer(spark, target, layers.RAW))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the deduplicated rows of the nine tables to detect an empty or incomplete load."""
    market = Marketplace.open(spark, source)
    return frames.table_row_counts(
        {table.name: market.table(table) for table in RAW_TABLES}
    )


def summarize_load(routed: DataFrame, table: Table) -> DataFrame:
    """Return a one-row load summary for a table, using each candidate's destination in ``part``."""
    staged_rows = zeroifnull(F.sum("copies"))
    added_rows = count_if(col("copies") == 0)
    return routed.select(
        lit(table.name).alias("table_name"),
        staged_rows.alias("staged_rows"),
        (staged_rows + added_rows - count(PARTITION_COLUMN)).alias("duplicate_rows"),
        added_rows.alias("added_rows"),
        count_if(col(PARTITION_COLUMN) == table.quarantine_name).alias(
            "quarantined_rows"
        ),
        count_if(col(PARTITION_COLUMN) == table.name).alias("loaded_rows"),
    )


def _write_with_quarantine(
    txn: Transaction, table: Table, routed: DataFrame
) -> DataFrame:
    return txn.split(
        routed.sortWithinPartitions(PARTITION_COLUMN, *table.searched_by),
        {table.name: table.columns, table.quarantine_name: [*table.columns, "reason"]},
    )


def _validate_rows(
    snapshot: Snapshot, df: DataFrame, table: Table, keys_from: DataFrame | None = None
) -> DataFrame:
    return integrity.with_violations(
        df, table, lambda parent: snapshot.read(parent.name), keys_from=keys_from
    )

"""Change data capture for streams in which a row can supersede an earlier row with the same key.

When an order is cancelled, its previous contribution has to be retracted. A streaming aggregation
keeps each key's current row in Spark's state store and emits upserts. These are appended to a
changelog, and the rows they supersede are looked up in the changelog files that contain their keys.
A new key, or a row that does not replace the current one, requires no history lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.dedup import has_non_null_key, nulls_last
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import Store, Transaction
from martwright.streaming.batches import publish_batches
from martwright.streaming.state import FIRST_SEEN, batch_time, read_rows_for_keys

_CHANGELOG_TABLE = "revisions"
# Serialize null fields and full-precision timestamps so that any change affects the checksum.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Revisions(NamedTuple):
    """A stream of upserted rows (``holders``) and its key columns (``keys``)."""

    holders: DataFrame
    keys: Sequence[str]


def revisions(stream: DataFrame, keys: Sequence[str], selector: Callable) -> Revisions:
    """Emit the rows that become the current row for their key in each micro-batch.

    ``selector`` is ``min`` or ``max``. It compares whole rows column by column, nulls last, so the
    result does not depend on arrival order. ``is_first`` flags a key's first version, and
    ``first_seen`` is that version's batch timestamp. Rows with a null key are ignored.
    """
    # Ties go to the earliest batch, so a duplicate row emits no revision.
    agg_func, direction = {min: (F.min, 1), max: (F.max, -1)}[selector]
    value_cols = [name for name in stream.columns if name not in keys]
    candidate = struct(
        nulls_last(value_cols).alias("row"), (direction * col("_batch")).alias("turn")
    )
    upserts = (
        stream.filter(has_non_null_key(keys))
        .withColumn("_batch", batch_time())
        .groupBy(*keys)
        .agg(
            agg_func(candidate).alias("_claim"),
            F.min("_batch").alias(FIRST_SEEN),
            F.max("_batch").alias("_now"),
        )
        .filter(col("_claim.turn") == direction * col("_now"))
        .select(
            *(
                name if name in keys else f"_claim.row.{name}"
                for name in stream.columns
            ),
            FIRST_SEEN,
            (col(FIRST_SEEN) == col("_now")).alias("is_first"),
        )
    )
    return Revisions(upserts, keys)


def publish_revisions(
    changes: Revisions,
    store: Store,
    table: str,
    apply_changes: Callable[[DataFrame, Transaction], object],
    static_tables: Sequence[DataFrame],
    interval: str | None = None,
    initialize: Callable[[Transaction], object] = lambda txn: None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch of :func:`revisions` to ``table``.

    ``apply_changes`` receives signed rows: ``sign`` is 1 for an upsert and -1 for a retraction.

    A retraction must subtract exactly what the row added, which depends on the ``static_tables``
    it was joined to. If those have changed since the last run, ``table`` is first rebuilt from the
    changelog. ``initialize`` seeds a new or truncated table.
    """
    checksums = [list(_compute_checksum(df)) for df in static_tables]
    if store.snapshot().marks.get("static") != checksums:
        with scratch_scope(), store.transaction() as txn:
            txn.marks["static"] = checksums
            if table in txn:
                txn.replace(table, txn.read(table).limit(0))
            initialize(txn)
            if _CHANGELOG_TABLE in txn:
                current_rows = materialize(
                    _compact_changelog(txn.read(_CHANGELOG_TABLE)).drop(FIRST_SEEN)
                )
                apply_changes(current_rows.withColumn("is_first", lit(True)), txn)

    def log_and_apply(batch: DataFrame, txn: Transaction) -> None:
        signed_rows = batch.withColumn("sign", lit(1))
        history = read_rows_for_keys(
            txn, _CHANGELOG_TABLE, batch.filter("NOT is_first"), changes.keys
        )
        if history is not None:
            retractions = _compact_changelog(history).withColumns(
                {"sign": lit(-1), "is_first": lit(False)}
            )
            signed_rows = signed_rows.unionByName(materialize(retractions))
        changelog_rows = signed_rows.drop("is_first").sortWithinPartitions(FIRST_SEEN)
        txn.append(
            _CHANGELOG_TABLE,
            changelog_rows,
            lambda df: _compact_changelog(df).orderBy(FIRST_SEEN),
        )
        apply_changes(signed_rows.drop(FIRST_SEEN), txn)

    return publish_batches(changes.holders, store, log_and_apply, interval)


def _compact_changelog(changelog: DataFrame) -> DataFrame:
    grouped = changelog.groupBy(*changelog.drop("sign").columns)
    return grouped.agg(F.sum("sign").cast("int").alias("sign")).filter("sign <> 0")


def _compute_checksum(df: DataFrame) -> tuple[int, int | None]:
    return df.agg(
        count("*"), bit_xor(xxhash64(to_json(struct("*"), _JSON_OPTIONS)))
    ).first()

"""State helpers for updating live tables incrementally, without rescanning all earlier batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    unix_micros,
    when,
)

from martwright.functions import ColumnOrName, as_column
from martwright.operators.dedup import has_non_null_key
from martwright.operators.frames import collect_distinct_values, union_all
from martwright.operators.joins import try_broadcast, is_small, lookup_join, semi_join
from martwright.sources.store import Snapshot, Transaction

FIRST_SEEN = "first_seen"


def batch_time() -> Column:
    """Return the micro-batch timestamp in microseconds. It is unchanged when a batch is replayed."""
    return unix_micros(current_timestamp())


def read_rows_for_keys(
    snapshot: Snapshot, table: str, returning_keys: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Read the rows for ``returning_keys``, pruning by ``first_seen``. Return None if given no keys."""
    # Safe to collect: there is one timestamp per batch, regardless of the row count.
    batch_times = collect_distinct_values(returning_keys, col(FIRST_SEEN))
    if not batch_times:
        return None
    candidates = snapshot.read(table).filter(
        f"{FIRST_SEEN} IN ({', '.join(map(str, batch_times))})"
    )
    return semi_join(candidates, returning_keys, keys)


def with_arrival_marks(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for each incoming key already in Spark's state store, for ``Arrivals``."""
    timestamped = stream.filter(has_non_null_key(keys)).withColumn(
        "_batch", batch_time()
    )
    markers = timestamped.groupBy(*keys).agg(
        F.min("_batch").alias(FIRST_SEEN),
        (F.min("_batch") < F.max("_batch")).alias("_returning"),
    )
    rows = stream.withColumn(FIRST_SEEN, when(has_non_null_key(keys), batch_time()))
    return union_all([rows, markers.filter("_returning")])


class Arrivals:
    """A micro-batch of :func:`with_arrival_marks` whose ``rows`` carry their key's ``first_seen``.

    Rows are stored with that timestamp, so lookups of a key's earlier rows can skip files using
    Parquet statistics, and a batch containing only new keys reads nothing.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._returning = batch.filter("_returning")
        markers = self._returning.select(*keys, col(FIRST_SEEN).alias("_earlier"))
        if not is_small(batch):
            markers = try_broadcast(markers) or markers
        rows = lookup_join(
            batch.filter(isnull("_returning")).drop("_returning"), markers, keys
        )
        self.rows = rows.withColumn(FIRST_SEEN, coalesce("_earlier", FIRST_SEEN)).drop(
            "_earlier"
        )

    def earlier(self, snapshot: Snapshot, table: str, like: DataFrame) -> DataFrame:
        """Return the stored rows for this batch's keys. ``like`` provides the table's schema."""
        stored_rows = read_rows_for_keys(snapshot, table, self._returning, self._keys)
        return like.limit(0) if stored_rows is None else stored_rows

    def append(self, txn: Transaction, table: str, rows: DataFrame) -> DataFrame:
        """Append rows for later lookup by :meth:`earlier`, and return them as stored."""
        sorted_rows = rows.sortWithinPartitions(FIRST_SEEN)
        return txn.append(table, sorted_rows, lambda df: df.orderBy(FIRST_SEEN))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task; an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the batch timestamp and is unchanged on replay.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*stream.columns)
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_new")).filter("_new").drop("_new")


def signed_value(value: ColumnOrName) -> Column:
    """Return a signed row's contribution to the sum of ``value``."""
    return col("sign") * as_column(value)


def signed_count(value: str) -> Column:
    """Return a signed row's contribution to the non-null count, which tells a 0 sum from a null one."""
    return signed_value(isnotnull(value).cast("int"))


def apply_deltas(
    snapshot: Snapshot, table: str, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the stored ``table`` merged with ``deltas``, summing each column not in ``group_cols``."""
    if table in snapshot:
        deltas = deltas.unionByName(snapshot.read(table).select(*deltas.columns))
    sums = [
        F.sum(column).alias(column)
        for column in deltas.columns
        if column not in group_cols
    ]
    return deltas.groupBy(*group_cols).agg(*sums)

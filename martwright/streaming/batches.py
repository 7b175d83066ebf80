"""File stream sources and exactly-once publishing of micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.schema import Table
from martwright.sources.folders import Folder
from martwright.sources.scratch import (
    get_parquet_codec,
    new_scratch_path,
    scratch_scope,
)
from martwright.sources.staging import staged_path
from martwright.sources.store import Store, Transaction

_CHECKPOINT = "checkpoint"


def read_landing_stream(
    spark: SparkSession, landing: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files from ``landing`` as a stream with its declared schema."""
    folder, _, name = staged_path(landing, table).rpartition("/")
    if not Folder(spark, folder).exists(name):
        raise FileNotFoundError(f"there is no {name} to stream from in {folder}")
    reader = spark.readStream.schema(table.struct).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern lets the path be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}")


def publish_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Transaction], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch in a ``store`` transaction.

    The batch ID and query ID are committed with the tables. If the query stops after that commit
    but before Spark checkpoints it, the replayed batch is detected and skipped. A mismatch between
    the tables and their checkpoint, for example after restoring only one of the two, raises a
    ``RuntimeError``. Without a trigger ``interval`` such as ``"1 minute"``, the query stops once it
    has processed all available data.
    """
    committed_query_id = store.snapshot().marks.get("query")
    if committed_query_id not in (None, _read_query_id(store)):
        raise RuntimeError(
            _format_checkpoint_mismatch(store, "were written under another checkpoint")
        )

    @scratch_scope()
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().marks.get("batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                _format_checkpoint_mismatch(
                    store, f"hold batch {last_batch_id}, but {batch_id} is due"
                )
            )
        # Writing runs the stateful operators exactly once, which a replayed batch also requires.
        path = new_scratch_path(store.spark)
        batch.write.parquet(path, compression=get_parquet_codec(store.spark))
        if batch_id > last_batch_id:
            store.prune()
            with store.transaction() as txn:
                txn.marks.update(batch=batch_id, query=_read_query_id(store))
                # Unlike the stream's own session, the caller's can use AQE to split skewed keys.
                process_batch(store.spark.read.schema(batch.schema).parquet(path), txn)

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=store.folder.path(_CHECKPOINT)
    )


def _read_query_id(store: Store) -> str | None:
    name = f"{_CHECKPOINT}/metadata"
    return (
        json.loads(store.folder.read_text(name))["id"]
        if store.folder.exists(name)
        else None
    )


def _format_checkpoint_mismatch(store: Store, detail: str) -> str:
    return (
        f"The tables in {store.folder.root} {detail}. Going on would lose or double rows: "
        "restore the tables together with their checkpoint, or start in a new folder."
    )

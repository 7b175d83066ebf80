"""Maintain individual tables in the ``keyed`` layer, where rows are deduplicated but not validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.operators.dedup import backfill_dimension, deduplicate
from martwright.plans import edits
from martwright.schema import (
    CATEGORIES,
    DELETE_REQUESTS,
    GEOLOCATION,
    KEYED_TABLES,
    PRODUCTS,
    REVIEWS,
    Table,
)
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import open_layer


def dedup_geolocation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the geolocation points, deduplicated on all columns because the table has no key."""
    points = Marketplace.open(spark, source).table(GEOLOCATION)
    return open_layer(spark, target, layers.KEYED).replace(GEOLOCATION.name, points)


def dedup_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate reviews, writing one intact source row per review with its staged row count.

    A review linked to multiple orders keeps the lowest order ID.
    """
    staged = Marketplace.open(spark, source).read(REVIEWS)
    reviews = deduplicate(staged, REVIEWS.key, count_as="staged_rows")
    return open_layer(spark, target, layers.KEYED).replace(REVIEWS.name, reviews)


def backfill_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the categories, backfilling those found only in products without a translation."""
    categories = _complete_categories(Marketplace.open(spark, source))
    return open_layer(spark, target, layers.KEYED).replace(CATEGORIES.name, categories)


@scratch_scope()
def delete_with_references(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Apply delete requests using the declared cascade, restrict and set-null rules.

    If the target (checked first) or the source is a loaded warehouse, its raw tables are modified.
    Otherwise, the deduplicated source tables are written without the rows deleted by this or any
    earlier run on the target. Runs are cumulative in both cases. ``changes`` is the directory
    containing the requests and defaults to ``source``. Returns the outcome for each affected row.
    """
    requests = edits.read_changes(spark, changes or source, DELETE_REQUESTS).drop(
        "request_id"
    )
    if raw_store := edits.resolve_raw_layer(spark, source, target):
        with raw_store.transaction() as raw:
            return edits.delete_rows(raw, requests)
    market = Marketplace.open(spark, source)

    def read_deduplicated(table: Table) -> DataFrame:
        df = (
            _complete_categories(market) if table == CATEGORIES else market.table(table)
        )
        return df.select(*table.columns)

    with open_layer(spark, target, layers.KEYED).transaction() as keyed:
        if edits.DELETE_OUTCOMES in keyed:
            prior_deletes = keyed.read(edits.DELETE_OUTCOMES).filter(
                "outcome = 'deleted'"
            )
            requests = requests.union(prior_deletes.select("table_name", "row_key"))
        keyed.replace_all(
            {table.name: read_deduplicated(table) for table in KEYED_TABLES}
        )
        return edits.delete_rows(keyed, requests)


def _complete_categories(market: Marketplace) -> DataFrame:
    return backfill_dimension(
        market.table(CATEGORIES), market.read(PRODUCTS), *CATEGORIES.key
    )

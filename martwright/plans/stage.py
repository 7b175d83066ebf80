"""Parse incoming CSV records into typed tables in the ``staging`` layer."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright import layers
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.schema import CSV_RECORDS, RAW_TABLES, REVIEWS, Table
from martwright.session import run_concurrently
from martwright.sources.csv_files import parse_csv_files
from martwright.sources.csv_records import (
    FILE_KEY,
    bad_records,
    file_verdicts,
    validate_records,
    to_typed_rows,
)
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.staging import read_staged
from martwright.sources.store import open_layer

REJECTED = "rejected_records"


class Staged(NamedTuple):
    """Typed rows from accepted files and malformed records from rejected files."""

    tables: dict[Table, DataFrame]
    rejected: DataFrame


def stage_records(records: DataFrame) -> tuple[Staged, DataFrame]:
    """Stage a table of CSV records, returning the staged data and per-file validation results."""
    validated = materialize(validate_records(records, RAW_TABLES), "sound_for")
    file_results = materialize(file_verdicts(validated))
    accepted = lookup_join(
        validated,
        file_results.filter("NOT accepted").select(*FILE_KEY),
        FILE_KEY,
        "left_anti",
    )
    tables = {table: to_typed_rows(accepted, table) for table in RAW_TABLES}
    return Staged(tables, bad_records(validated)), file_results


def stage_files(spark: SparkSession, paths: Mapping[Table, str]) -> Staged:
    """Stage a CSV file, directory or glob per table, numbering malformed records by starting line."""

    def stage_table(table: Table) -> tuple[DataFrame, DataFrame]:
        parsed, malformed, _ = parse_csv_files(spark, paths[table], table.fields)
        rejected_files = materialize(malformed.select("file_name").distinct())
        metadata_columns = {
            "target_table": lit(table.staging_name),
            "record_no": col("line_no"),
        }
        accepted = lookup_join(parsed, rejected_files, "file_name", "left_anti")
        return accepted.select(*table.columns), bad_records(
            malformed.withColumns(metadata_columns)
        )

    accepted, rejected = zip(*run_concurrently(spark, stage_table, paths))
    return Staged(dict(zip(paths, accepted)), union_all(rejected))


@scratch_scope()
def stage_csv_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV files into the nine staging tables, rejecting any file with a malformed record.

    A partial load could be mistaken for a complete one, so a rejected file contributes no rows. Its
    malformed records are written to ``rejected_records``. Returns per-file validation results.
    """
    staged, file_results = stage_records(read_staged(spark, source, CSV_RECORDS))
    tables = {table.staging_name: df for table, df in staged.tables.items()}
    with open_layer(spark, target, layers.STAGING).transaction() as staging:
        staging.replace_all(
            {**tables, REJECTED: staged.rejected, "file_verdicts": file_results}
        )
    return staging.read("file_verdicts")


@scratch_scope()
def read_review_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage review CSV files, preserving free text and rejecting only the malformed records.

    Reviews are customer-entered and the most likely to be malformed. Each is independent of the
    others, so valid records from a partially corrupt file are kept.
    """
    records = read_staged(spark, source, CSV_RECORDS)
    reviews = records.filter(records.target_table == REVIEWS.staging_name)
    validated = materialize(validate_records(reviews, [REVIEWS]))
    with open_layer(spark, target, layers.STAGING).transaction() as staging:
        stored = staging.replace_all(
            {
                "review_records": to_typed_rows(
                    validated, REVIEWS, "file_name", "record_no"
                ),
                "rejected_review_records": bad_records(validated),
            }
        )
    return stored["review_records"]

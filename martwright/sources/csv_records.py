"""Parsing and validation of CSV files ingested as a table of raw records.

Each record is validated independently, so even a single large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, size, when

from martwright.functions.csv_fields import (
    first_parse_error,
    split_record,
    parse_fields,
)
from martwright.schema import Table

FILE_KEY = ("file_name", "target_table")
HEADER_RECORD_NO = 1


def is_data_record() -> Column:
    """Return a predicate that excludes header records."""
    return col("record_no") != HEADER_RECORD_NO


def validate_records(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Split records into ``fields`` and set ``reason`` to each invalid record's first error.

    Headers are not validated. ``record_text`` is kept only for invalid records, and ``sound_for``
    holds the target table of each valid data record.
    """
    target = col("target_table")
    text = col("record_text")
    is_known_table = target.isin(*(table.staging_name for table in tables))
    reason = when(~is_data_record(), None).when(~is_known_table, "unknown_table")
    for table in tables:
        parse_error = first_parse_error(table.fields, parse_fields(table.fields))
        reason = reason.when(target == table.staging_name, parse_error)
    is_invalid = isnotnull("reason")
    return (
        records.withColumn("fields", split_record("record_text"))
        .withColumn("reason", reason)
        .select(
            *FILE_KEY,
            "record_no",
            "fields",
            "reason",
            when(is_invalid, text).alias("record_text"),
            when(is_data_record() & ~is_invalid, target).alias("sound_for"),
        )
    )


def to_typed_rows(
    validated_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return the valid records for ``table`` as typed rows, with ``extra_columns`` first."""
    valid_df = validated_df.filter(col("sound_for") == table.staging_name)
    return valid_df.select(*extra_columns, *parse_fields(table.fields))


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return invalid records with their file, record number, error reason and raw text."""
    record_no = col("record_no").cast("long")
    return validated_df.filter(isnotnull("reason")).select(
        *FILE_KEY, record_no, "reason", "record_text"
    )


def file_verdicts(validated_df: DataFrame) -> DataFrame:
    """Summarize validation per file. A file is ``accepted`` only if it has no invalid records."""
    record_count = count_if(is_data_record())
    is_accepted = count("reason") == 0
    null_count = when(is_data_record(), size(F.filter("fields", isnull))).otherwise(0)
    invalid_record_no = when(isnotnull("reason"), col("record_no"))
    return validated_df.groupBy(*FILE_KEY).agg(
        record_count.alias("records"),
        count("reason").alias("bad_records"),
        F.min(invalid_record_no).cast("long").alias("first_bad_record"),
        is_accepted.alias("accepted"),
        when(is_accepted, record_count).otherwise(0).alias("staged_rows"),
        when(is_accepted, F.sum(null_count)).otherwise(0).alias("null_fields"),
    )

"""Read-only data quality jobs that report constraint violations in the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.marts.marketplace import Marketplace
from martwright.operators import integrity
from martwright.operators.frames import union_all
from martwright.schema import KEYED_TABLES, RAW_TABLES, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import keeps_only_result


@keeps_only_result
def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate keys, distinguishing harmless exact duplicates from conflicts."""
    read_table = Marketplace.open(spark, source).read

    def find_violations(table: Table) -> DataFrame:
        id_col, *position_cols = table.key
        return integrity.check_primary_key(read_table(table), table.key).select(
            _label(table),
            col(id_col).alias("key_id"),
            (col(*position_cols) if position_cols else lit(None).cast("int")).alias(
                "key_position"
            ),
            "problem",
            "row_count",
            "distinct_rows",
        )

    return union_all(run_concurrently(spark, find_violations, KEYED_TABLES))


def check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls in required columns."""
    read_table = Marketplace.open(spark, source).read
    return union_all(
        integrity.check_not_null(read_table(table), table.required).select(
            _label(table), "*"
        )
        for table in RAW_TABLES
        if table.required
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values with no matching parent row in the source data."""
    read_table = Marketplace.open(spark, source).read
    return union_all(
        integrity.check_foreign_key(
            read_table(table), read_table(fk.parent), fk.column
        ).select(
            _label(table),
            lit(fk.column).alias("column_name"),
            "missing_value",
            lit(fk.parent.staging_name).alias("parent_table"),
            "row_count",
        )
        for table in RAW_TABLES
        for fk in table.foreign_keys
    )


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Find out-of-range review scores and strings that exceed their declared length."""
    read_table = Marketplace.open(spark, source).read

    def find_violations(table: Table) -> DataFrame:
        rules = integrity.domain_rules(table.fields)
        return integrity.check_domain(read_table(table), rules).select(
            _label(table), "*"
        )

    return union_all(map(find_violations, RAW_TABLES))


def _label(table: Table) -> Column:
    return lit(table.staging_name).alias("table_name")

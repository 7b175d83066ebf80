"""Read staged Parquet tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.schema import RAW_TABLES, Table
from martwright.sources.folders import Folder


def staged_path(source: str, table: Table, extension: str = "parquet") -> str:
    """Return the path of a staged table, which may be a single file or a directory."""
    return f"{str(source).rstrip('/')}/{table.staging_name}.{extension}"


def read_staged(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a staged table as is, including duplicates, nulls and orphaned rows."""
    return spark.read.schema(table.struct).parquet(staged_path(source, table))


def is_staged(spark: SparkSession, source: str, table: Table) -> bool:
    """Return whether the table exists in the source directory."""
    return Folder(spark, source).exists(f"{table.staging_name}.parquet")


def paths_by_table(paths: Mapping[str, str]) -> dict[Table, str]:
    """Convert paths keyed by raw or staging table name to paths keyed by :class:`Table`."""
    tables = {
        name: table for table in RAW_TABLES for name in (table.name, table.staging_name)
    }
    if unknown_names := sorted(paths.keys() - tables.keys()):
        raise ValueError(f"there is no table named {', '.join(unknown_names)}")
    return {tables[name]: str(path) for name, path in paths.items()}

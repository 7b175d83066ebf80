"""Lossless reading and writing of CSV exports.

The dialect is RFC 4180 with a header. An empty field is null, a quoted empty field is the empty
string, quotes are escaped by doubling, and a backslash is a literal character.

Spark's CSV reader is not used because it skips blank lines, accepts stray quotes and, with
``multiLine``, reads each file in a single task. Instead, every record is validated against the
grammar in :mod:`martwright.functions.csv_fields`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from martwright.functions.csv_fields import (
    EXPORT_TYPE_PATTERNS,
    MALFORMED_QUOTES,
    first_parse_error,
    has_valid_quoting,
    split_record,
    parse_fields,
)
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.schema import Field
from martwright.sources.scratch import materialize

# Broadcast block statistics for up to this many file blocks (roughly 100 TB of input).
_MAX_BROADCAST_BLOCKS = 1_000_000
# Errors that also apply to headers. Header names do not have to match the column types.
_IS_STRUCTURAL_ERROR = f"reason IN ('{MALFORMED_QUOTES}', 'wrong_field_count')"
_ERROR_COLUMNS = ("file_name", "line_no", "reason", "text AS record_text")
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


class ParsedFiles(NamedTuple):
    """Parse result: valid, typed ``rows`` with their ``file_name``, and errors in ``faults``.

    ``faults`` has the columns ``file_name``, ``line_no``, ``reason`` and ``record_text``. If
    ``certainly_sound`` is true, there are no errors and ``faults`` does not need to be checked.
    """

    rows: DataFrame
    faults: DataFrame
    certainly_sound: bool


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a CSV file or directory of any size into a scratch table, mapping fields by position.

    Raises ``ValueError`` with the file and line of the first invalid record: one with a stray or
    unclosed quote, the wrong number of fields (such as a blank line), or a type mismatch.
    """
    result = parse_csv_files(
        spark, path, [Field(field.name, field.dataType) for field in schema]
    )
    if not result.certainly_sound:
        for error in (
            result.faults.drop("record_text").orderBy("file_name", "line_no").take(1)
        ):
            raise ValueError(f"{error.file_name}, line {error.line_no}: {error.reason}")
    return result.rows.drop("file_name")


def parse_csv_files(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> ParsedFiles:
    """Parse and validate every record. Headers are checked only for quoting and field count.

    Each line is first parsed as a standalone record without a shuffle. Only lines that fail are
    shuffled and reassembled into multiline records. In the rare case that a line inside such a
    record is valid on its own, the files are reparsed and the affected blocks are shuffled in full.
    """
    lines = _read_lines(spark, path)
    return _parse(lines, fields, whole_blocks=False) or _parse(
        lines, fields, whole_blocks=True
    )


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write ``df`` to a new directory as CSV that round-trips through :func:`read_typed_csv`."""
    df.write.options(
        **(_GZIP_OPTIONS if gzip else {}),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue="",
        emptyValue='""',
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def _parse(
    lines: DataFrame, fields: Sequence[Field], whole_blocks: bool
) -> ParsedFiles | None:
    """Parse lines, or return None if failed lines alone cannot rebuild every multiline record."""
    is_candidate = "true" if whole_blocks else "reason IS NOT NULL"
    # Materialize for all later steps, since a rescan could produce different block boundaries.
    parsed = materialize(
        _validate_records(lines, fields, keep_text=is_candidate), dense=True
    )
    blocks = _collect_block_stats(parsed)
    stat_columns = [
        "block",
        "first_position",
        "lines_before",
        "flips_before",
        "flips_in_file",
    ]
    stats_df = lines.sparkSession.createDataFrame(
        pa.table({c: blocks[c].values for c in stat_columns})
    )
    numbered = parsed.join(
        broadcast(stats_df) if len(blocks) <= _MAX_BROADCAST_BLOCKS else stats_df,
        "block",
    ).withColumn("line_no", expr("lines_before + position - first_position + 1"))

    needs_reparse = f"({_build_in_predicate('block', blocks.block[blocks.entangled])} AND {is_candidate})"
    is_header = _build_in_predicate(
        "position", blocks.first_position[blocks.block_start == 0]
    )
    columns = [
        "file_name",
        *(f"value_{n} AS `{field.name}`" for n, field in enumerate(fields)),
    ]
    valid_df = parsed.where(
        f"reason IS NULL AND NOT ({needs_reparse} OR {is_header})"
    ).selectExpr(*columns)
    records = numbered.where(f"NOT {needs_reparse}").selectExpr(*_ERROR_COLUMNS)
    if blocks.entangled.any():
        reparsed = materialize(
            _validate_records(_rejoined(numbered.where(needs_reparse)), fields)
        )
        if not reparsed.where("incomplete").isEmpty():
            return None
        valid_df = valid_df.union(
            reparsed.where("reason IS NULL AND line_no > 1").selectExpr(*columns)
        )
        records = records.union(reparsed.selectExpr(*_ERROR_COLUMNS))
    errors_df = records.where(
        f"reason IS NOT NULL AND (line_no > 1 OR {_IS_STRUCTURAL_ERROR})"
    )
    return ParsedFiles(valid_df, errors_df, not blocks.faulty.any())


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file, block and position.

    ``flips`` is 1 if the line has an odd number of quotes, which toggles the quote state.
    """
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS position",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
        "value AS text",
    )


def _validate_records(
    records: DataFrame, fields: Sequence[Field], keep_text: str = "reason IS NOT NULL"
) -> DataFrame:
    """Parse ``text`` into typed columns (``value_0``, ...) and set ``reason`` on invalid rows."""
    values = {
        f"value_{n}": value
        for n, value in enumerate(parse_fields(fields, EXPORT_TYPE_PATTERNS))
    }
    return (
        records.withColumn("fields", _strip_carriage_return("text"))
        .withColumn("fields", split_record("fields", bare_breaks=False))
        .withColumns(values)
        .withColumn("reason", first_parse_error(fields, list(map(col, values))))
        .withColumn("text", expr(f"if({keep_text}, text, NULL)"))
        .drop("fields")
    )


def _collect_block_stats(lines: DataFrame) -> pd.DataFrame:
    """Collect per-block statistics to the driver, which already tracks each block to plan the scan.

    ``entangled`` flags blocks that contain part of a multiline record.
    """
    first_record_pos = "min(position) + if(block_start = 0, 1, 0)"
    last_error_pos = "max(if(reason IS NULL, -1, position))"
    stats_df = lines.groupBy("file_name", "block_start", "block").agg(
        expr("count(*) AS lines"),
        expr("sum(flips) AS flips"),
        expr("min(position) AS first_position"),
        expr(
            f"{last_error_pos} >= {first_record_pos} OR count_if({_IS_STRUCTURAL_ERROR}) > 0 AS faulty"
        ),
    )
    blocks = stats_df.toArrow().to_pandas().sort_values(["file_name", "block_start"])
    by_file = blocks.groupby("file_name")
    prior_toggles = by_file.flips.cumsum() - blocks.flips
    return blocks.assign(
        lines_before=by_file.lines.cumsum() - blocks.lines,
        flips_before=prior_toggles,
        flips_in_file=by_file.flips.transform("sum"),
        entangled=(blocks.flips > 0) | (prior_toggles % 2 == 1),
    )


def _build_in_predicate(column: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in values)
    return f"{column} IN ({literals})" if literals else "false"


def _rejoined(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records, each identified by its first line number.

    A file's n-th multiline record spans quote-state toggles 2n - 1 to 2n. A stray quote
    invalidates the toggle count, so no lines after it are merged.
    """
    block_window = Window.partitionBy("block").orderBy("position")
    toggle_count = col("flips_before") + F.sum("flips").over(block_window)
    # Add the missing opening and closing quotes so each line can be validated independently.
    balanced_line = concat(
        expr("""repeat('"', int((flipped - flips) % 2))"""),
        _strip_carriage_return("text"),
        expr("""repeat('"', int(flipped % 2))"""),
    )
    has_unclosed_quote = expr("flipped % 2 = 1 AND flipped = flips_in_file")
    has_quote_error = (
        ~has_valid_quoting(balanced_line, bare_breaks=False) | has_unclosed_quote
    )
    tagged_lines = materialize(
        lines.withColumn("flipped", toggle_count).select(
            "file_name",
            "line_no",
            "text",
            expr(
                "if(flips = 1 OR flipped % 2 = 1, (flipped + 1) div 2, NULL) AS record"
            ),
            has_quote_error.alias("stray"),
        )
    )
    fragments = tagged_lines.where("record IS NOT NULL")
    cutoffs = (
        fragments.where("stray")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("last_line"))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    multiline_records = (
        lookup_join(fragments, cutoffs, "file_name")
        .where("last_line IS NULL OR line_no <= last_line")
        .groupBy("file_name", "record")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("text"),
            expr("max(line_no) - min(line_no) >= count(*) AS incomplete"),
        )
    )
    return union_all(
        [tagged_lines.where("record IS NULL").drop("stray"), multiline_records]
    )


def _strip_carriage_return(column: str) -> Column:
    return expr(
        f"if(endswith({column}, '\\r'), left({column}, length({column}) - 1), {column})"
    )

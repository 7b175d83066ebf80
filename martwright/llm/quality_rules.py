"""Quality rules with thresholds fitted per language and source.

Word length varies by language, and some sources legitimately contain many symbols, so each text is
compared with others of the same language and source. It fails a signal if its value lies outside
Tukey's outer fences, three interquartile ranges (IQRs) beyond the quartiles. Unlike a percentile
cutoff, this drops nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from martwright.llm import sketches
from martwright.llm.rows import row_key, unpack_row, pack_row
from martwright.llm.texts import map_texts
from martwright.operators.joins import lookup_join, without
from martwright.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class Signal(NamedTuple):
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low ones too.

    Most clean texts have no symbols or duplicate lines, which makes both quartiles zero.
    ``least_spread`` therefore sets a minimum for the IQR.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
    signals: Sequence[Signal] = SIGNALS,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return each row's id, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``outliers`` and ``key``.

    A text fails the base check if it has fewer than ``min_words`` words, as null and empty texts
    do, or if too many of its words are in repeated trigrams. It is kept if it passes that check and
    has no ``outliers``, the comma-separated signals outside the bounds from
    :func:`fit_outlier_bounds`.

    Bounds are inclusive. A null language or source forms its own group. Every row contributes to
    the statistics and is evaluated, including duplicates and rows with a null id.
    """
    metrics = materialize(
        docs.select(
            col(doc_id).alias("id"),
            col(lang).alias("lang"),
            col(source).alias("source"),
            row_key(doc_id, text, lang, source).alias("key"),
            text_counts(text).alias("counts"),
        ).select("id", "lang", "source", "key", "counts.*")
    )
    signal_sketches = materialize(sketch_signals(metrics, signals))
    bounds_df = materialize(
        fit_outlier_bounds(signal_sketches, signals, iqr_multiplier, min_documents)
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("fences")[signal.name]
        value = _value(signal)
        return when((value < bounds["low"]) | (value > bounds["high"]), signal.name)

    num_words = col("n_words")
    failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    outliers = concat_ws(",", *map(flag_outlier, signals))
    return lookup_join(metrics, bounds_df, ["lang", "source"], nulls_match=True).select(
        col("id").alias(doc_id),
        *COUNT_COLUMNS,
        failed.alias("base_failed"),
        (~failed & (outliers == "")).alias("kept"),
        outliers.alias("outliers"),
        "key",
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rule_results: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return the full rows that passed :func:`evaluate_quality_rules`, including duplicates."""
    rows = docs.select(row_key(doc_id, text, lang, source).alias("key"), pack_row())
    return unpack_row(
        without(rows, materialize(rule_results.filter("NOT kept").select("key")), "key")
    )


def text_counts(text: str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` and ``n_lines``, the number of non-blank lines.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. A duplicate
    line is a non-blank line equal to an earlier one. A word counts as repeated if it is part of any
    word trigram that occurs more than once in the text.
    """
    return map_texts(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines")),
        text,
    )


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` over all non-blank texts.

    The union of the sketches of several batches is the sketch of their combined data.
    """
    entries = [
        struct(lit(s.name).alias("signal"), _value(s).alias("value")) for s in signals
    ]
    values = metrics.select("lang", "source", inline(array(*entries)))
    return sketches.build_sketches(values, ["lang", "source", "signal"], "value")


def fit_outlier_bounds(
    signal_sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: a map from signal to ``low`` and ``high``.

    The bounds lie ``iqr_multiplier`` IQRs outside the quartiles. A source with fewer than
    ``min_documents`` texts in a language falls back to that language's merged sketch, and a
    language with too few falls back to the corpus sketch.
    """

    def estimate_quartiles(name: str, keys: list[str], min_count: int) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            signal_sketches, keys, {"first": 0.25, "third": 0.75}
        )
        return estimates.select(
            *keys, when(col("count") >= min_count, struct("first", "third")).alias(name)
        )

    by_source = estimate_quartiles("own", ["signal", "lang", "source"], min_documents)
    by_language = estimate_quartiles("language", ["signal", "lang"], min_documents)
    joined = lookup_join(by_source, by_language, ["signal", "lang"], nulls_match=True)
    joined = lookup_join(joined, estimate_quartiles("corpus", ["signal"], 0), "signal")

    quartiles = coalesce("own", "language", "corpus")
    cases = []
    for signal in signals:
        margin = iqr_multiplier * greatest(
            quartiles["third"] - quartiles["first"], lit(signal.least_spread)
        )
        low = quartiles["first"] - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles["third"] + margin).alias("high"))
        cases.append(when(col("signal") == signal.name, bounds))
    entries = collect_list(struct("signal", coalesce(*cases)))
    return joined.groupBy("lang", "source").agg(
        map_from_entries(entries).alias("fences")
    )


def _value(signal: Signal) -> Column:
    return try_divide(signal.count, signal.per)


def _compute_text_counts(data: bytes) -> tuple[int, ...]:
    words = data.split()
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    repeat_starts = np.flatnonzero(
        np.fromiter(map(Counter(trigrams).get, trigrams), int) > 1
    )
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, _IGNORED_BYTES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(np.diff(repeat_starts, append=len(words)).clip(max=3).sum()),
        len(lines),
    )

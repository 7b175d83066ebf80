"""Tokenization of free text into words and phrases, regardless of case, whitespace or length."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    zip_with,
)

# A run of letters and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_CLAUSE_DELIMITERS = ".,;:!?\n"

# Words that negate the following word, by language.
NEGATIONS = {
    "english": ("not", "no", "never", "nor", "without"),
    "french": ("pas", "jamais", "sans", "aucun", "aucune"),
    "german": ("nicht", "nie", "ohne", "kein", "keine", "keinen"),
    "italian": ("non", "mai", "senza"),
    "portuguese": ("não", "nao", "nunca", "nem", "sem"),
    "spanish": ("no", "nunca", "ni", "sin"),
}


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def word_bigrams(tokens: Column) -> Column:
    """Return bigrams of adjacent words, which distinguish "not good" from "good"."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    return array_compact(
        zip_with(tokens, next_tokens, lambda a, b: concat(a, lit(" "), b))
    )


def extract_content_words(
    text: Column, stop_words: Collection[str], negations: Collection[str]
) -> Column:
    """Extract lowercase words, dropping stop words and merging each negation with the next word.

    For example, "isn't very lovely" gives "not lovely". Negations do not cross clause boundaries.
    """
    normalized = regexp_replace(lower(text), r"\b(?:\p{L}{1,6}n['’]t|cannot)\b", "not")
    tokens = regexp_extract_all(
        normalized, lit(f"{_WORD_PATTERN}|[{_CLAUSE_DELIMITERS}]"), 0
    )
    excluded_words = sorted({*stop_words} - {*negations})
    filtered_text = array_join(
        F.filter(tokens, lambda token: ~token.isin(excluded_words)), " "
    )
    negation_pattern = f"(?:{'|'.join(negations)})(?: |$)" if negations else "(?!)"
    term_pattern = f"(?<![^ ])(?:{negation_pattern})?(?!{negation_pattern})[^ {_CLAUSE_DELIMITERS}]+"
    return regexp_extract_all(filtered_text, lit(term_pattern), 0)

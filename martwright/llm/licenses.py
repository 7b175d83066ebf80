"""License notice detection using conditional compression.

A block of text that contains a notice compresses better with that notice as the dictionary. Each
block around a cue word is compressed with the templates as Zstandard raw dictionaries, and the
templates are ranked by bytes saved. Compression cannot distinguish "version 2" from "version 3",
and a short template's rank depends on the surrounding words. The rank therefore only sets the
evaluation order: every candidate is aligned with the text, and word edits determine the best match.

Most cue words occur in ordinary prose. A prefilter skips a template only when the block is missing
too many of its words to reach the similarity threshold.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.license_notices import CUE_WORDS, DECISIVE_WORDS, NOTICES
from martwright.llm.texts import decode, map_texts_with

FINDING_SCHEMA = (
    "license string, verdict string, start long, end long, saving double, similarity double, "
    "differences string"
)

# Captures a word or version number. List item numbers at the start of a line are not captured.
_WORD_PATTERN = re.compile(
    r"^[^\w\n]{0,12}\d{1,2}[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)", re.MULTILINE
)
_NEGATIONS = frozenset({"not", "never", "nor", "no longer"})
# Cues within this many words share one block.
_STRIDE = 6
# Zstandard skips entropy coding below 64 literals, so a dictionary match can increase a short
# block's compressed size. This padding matches no template and keeps blocks above that threshold.
_FILLER = bytes(range(256))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    cues: Collection[str] = CUE_WORDS,
    min_similarity: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``licenses`` array with one ``FINDING_SCHEMA`` struct per notice, in text order.

    ``templates`` are (license, notice text) pairs, and each text must contain one of the lowercase
    ``cues``. ``similarity`` is one minus the word edit distance divided by the template length. The
    closest template that reaches ``min_similarity`` for a block is reported. Case, punctuation and
    line breaks are ignored, and ties go to the earlier template.

    ``start`` and ``end`` are code point offsets, and ``saving`` is bytes saved per template byte.
    ``differences`` lists deletions as ``-word`` and insertions as ``+word``. The ``verdict`` is
    ``exact``, ``variant``, or ``altered`` if a name, a number or a word like "not" differs. An
    altered notice only resembles the license and needs manual review.

    Rows are scanned independently, including duplicates. Null or empty texts have no findings.
    """
    for name, notice_text in templates:
        if not set(cues).intersection(_words(notice_text)[0]):
            raise ValueError(f"a template of {name} holds none of the cue words")
    make_scanner = partial(_Scanner, list(templates), frozenset(cues), min_similarity)
    return docs.withColumn(
        "licenses",
        map_texts_with(make_scanner, f"array<struct<{FINDING_SCHEMA}>>", text),
    )


class _Template(NamedTuple):
    name: str
    words: list[str]
    first_cue: int
    size: int
    compressor: zstandard.ZstdCompressor

    @property
    def reach(self) -> int:
        """Search radius around a cue, wide enough to fully align a notice the block truncates."""
        return 2 * len(self.words) + _STRIDE


class _Match(NamedTuple):
    template: _Template
    saving: float
    first: int
    last: int
    edits: list[tuple[str, str]]

    def leads_in(self, other: _Match, words: list[str]) -> bool:
        """Return whether this is the same notice as ``other`` plus part of its own prefix."""
        contains_other = self.first < other.first and other.last <= self.last
        if not contains_other or self.template.name != other.template.name:
            return False
        # Words inserted after the prefix may have been aligned in its place.
        preceding = words[max(self.first - len(self.edits), 0) : other.first]
        return not set(preceding).isdisjoint(
            self.template.words[: -len(other.template.words)]
        )


class _Vocabulary:
    """Template word counts, used to compute a cheap upper bound on similarity to a block."""

    def __init__(self, templates: list[_Template]):
        words = sorted({word for template in templates for word in template.words})
        self._numbers = {word: word_id for word_id, word in enumerate(words)}
        counts = [
            [template.words.count(word) for word in words] for template in templates
        ]
        self._counts = np.array(counts, np.int32).reshape(len(templates), len(words))
        self._lengths = self._counts.sum(axis=1)
        self._reaches = np.array([template.reach for template in templates], np.int32)[
            :, None
        ]
        self._widest = int(self._reaches.max(initial=0))

    def greatest_similarities(self, words: list[str], pos: int) -> np.ndarray:
        """Return the fraction of each template's words found within its search radius of a cue.

        This is an upper bound on similarity because every missing word costs an edit.
        """
        min_distances = [self._widest + 1] * len(self._numbers)
        start = max(pos - self._widest, 0)
        for offset, word in enumerate(words[start : pos + self._widest], start - pos):
            if (word_id := self._numbers.get(word)) is not None:
                min_distances[word_id] = min(min_distances[word_id], abs(offset))
        return (self._counts * (min_distances <= self._reaches)).sum(
            axis=1
        ) / self._lengths


class _Scanner:
    def __init__(
        self, templates: list[tuple[str, str]], cues: frozenset, min_similarity: float
    ):
        self._cues = cues
        self._similarity = min_similarity
        # Pin the parameters, since a compression level alone would vary them by dictionary size.
        params = zstandard.ZstdCompressionParameters.from_level(9, source_size=4096)
        self._plain = zstandard.ZstdCompressor(compression_params=params)
        self._templates = []
        for name, notice_text in templates:
            words = _words(notice_text)[0]
            content = " ".join(words).encode()
            zdict = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(
                compression_params=params, dict_data=zdict
            )
            first_cue = [word in cues for word in words].index(True)
            self._templates.append(
                _Template(name, words, first_cue, len(content), compressor)
            )
        self._vocabulary = _Vocabulary(self._templates)
        self._decisive = DECISIVE_WORDS.union(
            *(_words(name)[0] for name, _ in templates)
        )

    def __call__(self, data: bytes) -> list[tuple]:
        text = decode(data)
        lowered = text.lower()
        if not any(cue in lowered for cue in self._cues):
            return []
        words, spans = _words(text)
        matches, stride_end = [], 0
        for pos, word in enumerate(words):
            if pos >= stride_end and word in self._cues:
                stride_end = pos + _STRIDE
                while self._cues.intersection(words[pos:stride_end]) and (
                    match := self._notice(words, pos)
                ):
                    matches.append(match)
                    # Mask the matched words so adjacent notices can be found next.
                    words[match.first : match.last + 1] = [""] * (
                        match.last + 1 - match.first
                    )
        return [
            self._finding(match, spans)
            for match in sorted(matches, key=lambda m: m.first)
        ]

    def _saving(self, template: _Template, words: list[str], pos: int) -> float:
        """Return the bytes saved per template byte on a template-sized block around a cue."""
        start = pos - template.first_cue
        window = words[max(start - _STRIDE, 0) : start + len(template.words) + _STRIDE]
        block = " ".join(filter(None, window)).encode() + _FILLER
        bytes_saved = len(self._plain.compress(block)) - len(
            template.compressor.compress(block)
        )
        return bytes_saved / template.size

    def _notice(self, words: list[str], pos: int) -> _Match | None:
        """Return the best match near the cue ``words[pos]``, recentering the search on the match.

        The window around an adjacent cue may truncate a notice and make it match a related license.
        """
        match, visited = self._closest(words, pos), set()
        while match and not match.first <= pos <= match.last and pos not in visited:
            visited.add(pos)
            pos = min(match.first + match.template.first_cue, match.last)
            match = self._closest(words, pos)
        return match

    def _closest(self, words: list[str], pos: int) -> _Match | None:
        """Rank and align all candidate templates around ``words[pos]`` and return the best."""
        eligible = (
            self._vocabulary.greatest_similarities(words, pos) >= self._similarity
        )
        if not eligible.any():
            return None
        savings = {
            i: self._saving(self._templates[i], words, pos)
            for i in np.flatnonzero(eligible)
        }
        by_index = {}
        for index in sorted(savings, key=savings.get, reverse=True):
            template = self._templates[index]
            start = max(pos - template.reach, 0)
            first, last, edits = _align(
                template.words, words[start : pos + template.reach]
            )
            if first <= last and _similarity(template, edits) >= self._similarity:
                edits = [
                    ("", word) for word in _find_negations(words, start + first)
                ] + edits
                by_index[index] = _Match(
                    template, savings[index], start + first, start + last, edits
                )
        matches = [by_index[index] for index in sorted(by_index)]
        best = max(
            matches,
            key=lambda m: len(m.template.words) - 3 * len(m.edits),
            default=None,
        )
        # An unprefixed template must not hide a change of meaning in the prefix.
        altered_matches = (
            m for m in matches if m.leads_in(best, words) and self._altered(m.edits)
        )
        return next(altered_matches, best)

    def _altered(self, edits: list[tuple[str, str]]) -> bool:
        return any(
            word in self._decisive or word[:1].isdigit()
            for edit in edits
            for word in edit
        )

    def _finding(self, match: _Match, spans: list[tuple[int, int]]) -> tuple:
        template, saving, first, last, edits = match
        differences = [
            sign + word for edit in edits for sign, word in zip("-+", edit) if word
        ]
        verdict = "altered" if self._altered(edits) else "variant" if edits else "exact"
        span = spans[first][0], spans[last][1]
        similarity = _similarity(template, edits)
        return template.name, verdict, *span, saving, similarity, " ".join(differences)


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Tokenize text into lowercase words and their spans, normalizing "3.0" to "3"."""
    matches = [match for match in _WORD_PATTERN.finditer(text) if match[1]]
    return [m[1].lower().removesuffix(".0") for m in matches], [
        m.span() for m in matches
    ]


def _find_negations(words: list[str], start: int) -> list[str]:
    """Return negations in the two words before the notice at ``words[start]`` or its verb."""
    if words[max(start - 3, 0) : start] == ["under", "the", "terms"]:
        start -= 3
    prefix = words[max(start - (3 if words[start] == "under" else 2), 0) : start]
    negations = _NEGATIONS.intersection([*prefix, *map(" ".join, pairwise(prefix))])
    return " ".join(sorted(negations)).split()


def _similarity(template: _Template, edits: list) -> float:
    return (len(template.words) - len(edits)) / len(template.words)


def _align(
    template: list[str], words: list[str]
) -> tuple[int, int, list[tuple[str, str]]]:
    """Return the first and last word index of the best-matching span, and its (old, new) edits.

    Uses semi-global edit distance, with a free start and end in the text (Sellers, 1980).
    """
    text = np.array(words, object)
    insertion_costs = np.arange(len(words) + 1)
    cost = np.zeros((len(template) + 1, len(words) + 1), np.int64)
    for row, word in enumerate(template, 1):
        cost[row] = cost[row - 1] + 1
        cost[row, 1:] = np.minimum(cost[row, 1:], cost[row - 1, :-1] + (text != word))
        cost[row] = np.minimum.accumulate(cost[row] - insertion_costs) + insertion_costs
    # If the last word was substituted, include its replacement in the span.
    end = int(cost[-1].argmin())
    if end < len(words) and cost[-1, end + 1] == cost[-1, end] and words[end]:
        end += 1
    row, column, edits = len(template), end, []
    while row:
        old = template[row - 1]
        new = words[column - 1] if column else ""
        if column and cost[row, column] == cost[row - 1, column - 1] + (old != new):
            row, column = row - 1, column - 1
        elif cost[row, column] == cost[row - 1, column] + 1:
            row, new = row - 1, ""
        else:
            column, old = column - 1, ""
        if old != new or not new:
            edits.append((old, new))
    return column, end - 1, edits[::-1]

"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, QI 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated according to its position. A text's profile is the sum of its trigram
vectors, and a language's prototype is the sum of its texts' L2-normalized profiles. Vectors are
bit-packed, so the product is computed as an XOR.

Trigrams use sublinear term frequency weights, 1 + round(log(count)). With raw counts, boilerplate
such as a slogan or menu entry repeated a few hundred times would dominate a page's profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import partial
from hashlib import shake_128
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, greatest, lit, sqrt, try_divide

from martwright.llm.rows import uniform
from martwright.llm.texts import TextFunction, decode, map_texts_with, text_bytes

UNDETERMINED = "und"
# Prototypes are sent to every task. A column with more distinct labels is not a language column.
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_OTHER, _LETTER, _MARK = range(3)
# Code point range that covers the combining marks of every Unicode script.
_MARK_RANGE = range(0x300, 0x1F000)
_LETTER_BITS = 21
# Largest batch that cannot overflow the one-byte bit counters.
_TRIGRAM_BATCH_SIZE = 255
# Normalized profiles are converted to fixed point so their sums are exact and order-independent.
_FIXED_POINT_SCALE = 2**24


class Prototypes(NamedTuple):
    """Languages in ascending order, each with a unit-length prototype vector and a variety.

    Variety is the effective number of distinct trigrams. The higher it is, the longer a text must
    be for its profile to converge to the prototype.
    """

    languages: list[str]
    vectors: np.ndarray
    varieties: np.ndarray


class _Profile(NamedTuple):
    """The weighted sum of a text's trigram vectors, with the trigram count and total weight."""

    vector: np.ndarray
    trigrams: int
    weight: int


def fit_prototypes(
    docs: DataFrame,
    dimensions: int = 2048,
    texts_per_language: int = 4000,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> Prototypes:
    """Fit a prototype for each value of ``lang`` from full texts.

    Languages with more than ``texts_per_language`` rows are deterministically downsampled to that
    expected size. Texts are deduplicated, and rows with a null language or no letters are ignored.
    If no rows remain, the result contains no languages.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    labelled_df = docs.select(
        col(lang).cast("string").alias("lang"),
        text_bytes(text).alias("text"),
        uniform(doc_id, text).alias("draw"),
    ).filter("lang IS NOT NULL")
    counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    count_map = create_map(*(lit(x) for row in counts for x in row)).cast(
        "map<string,long>"
    )
    sample_df = labelled_df.filter(
        col("draw") * count_map[col("lang")] < texts_per_language
    )

    sums_table = (
        sample_df.select("lang", "text")
        .distinct()
        .mapInArrow(
            partial(_sum_profiles_by_language, dimensions),
            "lang string, place long, amount long",
        )
        .groupBy("lang", "place")
        .agg(F.sum("amount").cast("double").alias("amount"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    sums = sums_table["amount"].to_numpy().reshape(-1, dimensions + 1)
    norms = np.linalg.norm(sums[:, :-1], axis=1)
    varieties = dimensions * (sums[:, -1] / norms) ** 2
    languages = sums_table["lang"].unique().to_pylist()
    return Prototypes(languages, sums[:, :-1] / norms[:, None], varieties)


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, text: str = "text"
) -> DataFrame:
    """Add the nearest prototype's language as ``lang_pred`` and its cosine similarity as ``score``.

    Scores are clipped to [0, 1]. Predictions depend only on the text, so duplicate rows get the
    same result. Ties go to the first language. The result is ``und`` with score 0 if the text is
    null or has no letters, or if ``prototypes`` contains no languages.
    """
    prediction = _predict_language(prototypes, text)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    wanted: Collection[str] | None = None,
    min_fit: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Return the rows in a ``wanted`` language, unchanged. Defaults to all fitted languages.

    Drops texts that are null or have no letters, texts in an unknown language (scoring below
    ``min_fit`` times the expected score for their length), and texts in an unknown script (scoring
    no better than chance). If no languages were fitted and ``wanted`` is None, every text that
    contains a letter is kept.
    """
    if wanted is None and not prototypes.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    allowed_languages = set(prototypes.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    pred = _predict_language(prototypes, text)
    # Three standard deviations of the cosine similarity between unrelated vectors.
    noise_floor = lit(3 / prototypes.vectors.shape[1] ** 0.5)
    # Relax the threshold for short texts, which may consist entirely of rare words.
    min_score = pred["expected"] * (
        min_fit - try_divide(lit(2), sqrt(pred["trigrams"]))
    )
    meets_threshold = pred["score"] >= greatest(min_score, noise_floor)
    return docs.filter(pred["lang"].isin(sorted(allowed_languages)) & meets_threshold)


def _sum_profiles_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's normalized profiles by language.

    The last element of each sum is the trigram weight, scaled the same way as the profiles.
    """
    profiler = _Profiler(dimensions)
    totals = defaultdict(int)
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            profile, num_trigrams, weight = profiler.profile(text.as_py() or b"")
            if num_trigrams:
                normalized = np.append(profile, weight) / np.linalg.norm(profile)
                totals[language] += np.rint(normalized * _FIXED_POINT_SCALE).astype(
                    np.int64
                )
    indices = np.arange(dimensions + 1)
    for language, total in totals.items():
        yield pa.record_batch(
            {"lang": [language] * len(indices), "place": indices, "amount": total}
        )


def _predict_language(prototypes: Prototypes, text: str) -> Column:
    languages, vectors, varieties = prototypes

    def make_predictor() -> TextFunction:
        profiler = _Profiler(vectors.shape[1])

        def predict(data: bytes) -> tuple[str, float, float, int]:
            profile, num_trigrams, _ = profiler.profile(data)
            if not (languages and num_trigrams):
                return UNDETERMINED, 0.0, 0.0, num_trigrams
            similarities = vectors @ profile / np.linalg.norm(profile)
            best = similarities.argmax()
            expected_score = (num_trigrams / (num_trigrams + varieties[best])) ** 0.5
            return (
                languages[best],
                similarities[best].clip(0, 1),
                expected_score,
                num_trigrams,
            )

        return predict

    schema = "lang string, score double, expected double, trigrams long"
    return map_texts_with(make_predictor, schema, text)


class _Profiler:
    """Encodes texts as profiles. Letter vectors are derived from hashes, so any script works."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._kinds = np.full(len(code_points), _OTHER, np.uint8)
        self._kinds[np.char.isalpha(code_points.view("<U1"))] = _LETTER
        self._kinds[
            [p for p in _MARK_RANGE if unicodedata.category(chr(p))[0] == "M"]
        ] = _MARK

    def profile(self, data: bytes) -> _Profile:
        trigrams, counts = self._trigrams(data)
        alphabet = np.union1d(trigrams[1], [_SPACE])
        vectors = self._letter_vectors(alphabet)
        rotated_1, rotated_2 = (np.roll(vectors, shift, axis=1) for shift in (1, 2))
        letter_indices = alphabet.searchsorted(trigrams)
        weights = 1 + np.rint(np.log(counts)).astype(np.int64)
        negative_counts = np.zeros(self._dimensions, np.int64)
        for weight in range(1, weights.max(initial=0) + 1):
            weight_group = letter_indices[:, weights == weight]
            for start in range(0, weight_group.shape[1], _TRIGRAM_BATCH_SIZE):
                last, middle, first = weight_group[
                    :, start : start + _TRIGRAM_BATCH_SIZE
                ]
                packed = (
                    rotated_2.take(first, 0)
                    ^ rotated_1.take(middle, 0)
                    ^ vectors.take(last, 0)
                )
                # Unpack each bit into a byte so one uint64 addition counts eight dimensions.
                unpacked = np.unpackbits(packed.view(np.uint8), axis=1).view(np.uint64)
                negative_counts += weight * unpacked.sum(axis=0).view(np.uint8).astype(
                    np.int64
                )
        return _Profile(
            weights.sum() - 2.0 * negative_counts, counts.sum(), weights.sum()
        )

    def _trigrams(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct trigrams (three rows of code points, last letter first) and their counts.

        The text is padded with spaces, and each run of non-letters collapses to one space. A
        combining mark on a letter, such as an Indic or Thai vowel sign, is treated as a letter.
        """
        normalized = unicodedata.normalize("NFC", f" {decode(data).lower()} ")
        codes = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
        categories = self._kinds.take(codes)
        if not (is_base_char := categories != _MARK).all():
            categories = categories[is_base_char][is_base_char.cumsum() - 1]
        is_letter = categories == _LETTER
        codes = np.where(is_letter, codes, _SPACE)
        codes = codes[is_letter | np.concatenate([[True], is_letter[:-1]])].astype(
            np.int64
        )
        keys = (
            (codes[:-2] << 2 * _LETTER_BITS) | (codes[1:-1] << _LETTER_BITS) | codes[2:]
        )
        keys, counts = np.unique(keys, return_counts=True)
        return (keys >> _LETTER_BITS * np.arange(3)[:, None]) & (
            2**_LETTER_BITS - 1
        ), counts

    def _letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        hashes = (
            shake_128(chr(p).encode()).digest(self._dimensions // 8)
            for p in code_points
        )
        return np.frombuffer(b"".join(hashes), "<u8").reshape(len(code_points), -1)

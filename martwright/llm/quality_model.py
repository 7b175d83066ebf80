"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013). Shards of the examples are trained in parallel
and their optimizer states are averaged after each pass (McDonald, Hall and Mann, NAACL 2010).

N-grams are extracted from both the raw words and their word shapes ("Hello," becomes "Aa,", and a
word that repeats the previous one has a dedicated shape). Shape features let patterns such as
all-caps text, markup and word repetition generalize to words and languages unseen in training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from martwright.llm.rows import uniform
from martwright.llm.texts import map_texts, text_bytes
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize, scratch_scope

_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
_REPEATED_WORD_HASH = xxh64_intdigest(b"same word again")
# 2^64 divided by the golden ratio: the usual multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FeatureHasher(NamedTuple):
    """Hashes n-grams of up to ``longest`` words into ``2**bits`` buckets, plus a final bias term."""

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def of(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse vector: indices and square roots of relative n-gram frequencies."""
        words = _word_hashes(data)
        char_shapes = np.frombuffer(b" " + data.translate(_CHAR_SHAPE_TABLE), np.uint8)
        shapes = _word_hashes(
            char_shapes[1:][char_shapes[1:] != char_shapes[:-1]].tobytes()
        )
        shapes[1:][words[1:] == words[:-1]] = _REPEATED_WORD_HASH
        hashes = []
        for tokens in (words, ~shapes):
            hashes.append(tokens * _HASH_MULTIPLIER)
            for offset in range(1, self.longest):
                hashes.append((hashes[-1][:-1] ^ tokens[offset:]) * _HASH_MULTIPLIER)
        buckets = (np.concatenate(hashes) >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        return np.append(indices, self.size - 1), np.append(
            np.sqrt(counts / len(buckets)), 1.0
        )


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer with the per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    As in the paper, ``z`` is the adjusted sum of gradients and ``n`` the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from the ``z`` and ``n`` accumulators."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``state`` in place from one example. Its two rows are ``z`` and ``n``."""
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0][indices], state[1][indices] = z + gradient - sigma * weights, new_n


class QualityModel(NamedTuple):
    features: FeatureHasher
    weights: np.ndarray


@scratch_scope()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    passes: int = 3,
    examples_per_shard: int = 2500,
    features: FeatureHasher = FeatureHasher(),
    ftrl: Ftrl = Ftrl(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by hash.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Examples are
    deduplicated by id, using the mean label and the minimum text. Without examples, all weights are
    zero. The result does not depend on how the inputs are partitioned.
    """
    examples, num_examples = _build_training_examples(
        docs.select(col(doc_id).alias("id"), text_bytes(text).alias("text")),
        labels.select(
            col(doc_id).alias("id"), col(label).cast("double").alias("label")
        ),
        max_examples,
    )
    shuffle_key = xxhash64("id", lit("turn"))
    num_shards = max(ceil(num_examples / examples_per_shard), 1)
    # Partition once and cache for all passes. Lost partitions are recomputed in the same row order.
    sharded = (
        examples.withColumn("shard", pmod(shuffle_key, lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(shuffle_key, "id")
        .persist()
    )
    state = np.zeros((2, features.size), np.float32)
    try:
        for _ in range(passes):
            states_df = sharded.mapInArrow(
                partial(_learn, state, features, ftrl), "state binary"
            )
            if states := [
                np.frombuffer(row.state, np.float32) for row in states_df.collect()
            ]:
                state = np.mean(states, axis=0).reshape(state.shape)
    finally:
        sharded.unpersist()
    return QualityModel(features, ftrl.weights(*state))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Predict the probability of label 1 from the text. Null or empty text uses only the bias."""
    return map_texts(partial(_score, model), "double", text)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add :func:`quality_score` as ``score``, and ``predicted``: 1 if ``score >= threshold``."""
    scored = docs.withColumn("score", quality_score(model, text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and including duplicates."""
    return docs.filter(quality_score(model, text) >= threshold)


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, int]:
    mean_labels = (
        labels.filter("label IN (0, 1)").groupBy("id").agg(avg("label").alias("label"))
    )
    matched = materialize(
        lookup_join(mean_labels, texts.select("id").distinct(), "id", "left_semi")
    )
    count = matched.count()
    # Downsample to about twice the limit so the final sort stays small for any number of labels.
    candidates = matched.filter(uniform("id") * count < 2 * limit + 100)
    sampled = candidates.orderBy(uniform("id"), "id").limit(limit)
    joined = texts.join(broadcast(sampled), "id")
    return joined.groupBy("id", "label").agg(F.min("text").alias("text")), min(
        count, limit
    )


def _learn(
    start: np.ndarray,
    features: FeatureHasher,
    ftrl: Ftrl,
    shard: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state, num_examples = start.copy(), 0
    for batch in shard:
        num_examples += len(batch)
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            ftrl.update(state, *features.of(text.as_py() or b""), label)
    if num_examples:
        yield pa.record_batch({"state": [state.tobytes()]})


def _score(model: QualityModel, data: bytes) -> float:
    indices, values = model.features.of(data)
    return _sigmoid(model.weights[indices] @ values)


def _word_hashes(data: bytes) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, data.split()), np.uint64)


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * float(np.tanh(logit / 2))

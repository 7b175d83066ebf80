"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Token IDs are packed into binary values as little-endian unsigned 32-bit integers, which Spark
transfers far more cheaply than arrays. Unpack a value with ``numpy.frombuffer(value, "<u4")``.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, posexplode_outer
from tokenizers import Tokenizer

from martwright.llm.rows import unpack_row, pack_row
from martwright.llm.texts import decode, text_bytes

ID_TYPE = np.dtype("<u4")
# Size limit of each worker's word-to-token-ID cache, enough for over a million typical words.
CACHE_BYTES = 48 * 2**20
_BYTES_AT_ONCE = 2**22
_WORD_BATCH_SIZE = 256

# Split pattern for BPE vocabularies with an end-of-word suffix. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes by leading UTF-8 byte. Classes >= _VISIBLE are never whitespace.
_UNSURE, _SPACE, _VISIBLE, _LETTER, _PUNCTUATION = range(5)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[ord(" ")] = _SPACE
# Non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_BYTE_CLASSES[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0x100)]] = (
    _VISIBLE
)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def text_encoder(
    spark: SparkSession, tokenizer: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a factory that tasks call to get an :class:`Encoder`.

    The encoder tokenizes the full text and appends ``end_id``. No other tokens are added, and
    special token strings are treated as plain text. The file is only needed on the driver.
    """
    payload = {"definition": Path(tokenizer).read_text(encoding="utf-8")}
    return partial(_worker_encoder, spark.sparkContext.broadcast(payload), end_id)


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, text: str = "text"
) -> DataFrame:
    """Tokenize each text and split it into rows of ``capacity`` tokens; the last may be shorter.

    The text column is replaced by ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids``. A null or empty text yields one piece with only ``end_id``. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_encoder = text_encoder(docs.sparkSession, tokenizer, end_id)
    stride = capacity * ID_TYPE.itemsize

    @arrow_udf("array<binary>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = get_encoder()(texts)
        pieces = (
            [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
        )
        return pa.array(pieces, pa.list_(pa.binary()))

    explode_expr = posexplode_outer(tokenize_and_split(text_bytes(text)))
    exploded = docs.select(pack_row(), explode_expr.alias("piece", "ids"))
    span_columns = {
        "start": col("piece").cast("long") * capacity,
        "length": expr(f"octet_length(ids) div {ID_TYPE.itemsize}"),
    }
    return unpack_row(
        exploded.withColumns(span_columns), "piece", *span_columns, "ids"
    ).drop(text)


class Encoder:
    """Tokenizer wrapper that caches token IDs per distinct word without changing the output.

    Caching is only correct if no token spans a boundary from :func:`_word_starts`. For tokenizers
    not known to guarantee this, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str, end_id: int):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _is_safe_to_cache_words(json.loads(definition))
        self._end = np.array(end_id, ID_TYPE).tobytes()
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token IDs of each UTF-8 text, with the end token appended."""
        encode = self._by_words if self.by_word else self._whole
        batch, batch_bytes = [], 0
        for row_number, value in enumerate(texts, 1):
            batch.append(value.as_py() or b"")
            batch_bytes += len(batch[-1])
            if (
                batch_bytes >= _BYTES_AT_ONCE
                or row_number == len(texts)
                or not self.by_word
            ):
                yield from (ids.as_py() + self._end for ids in encode(batch))
                batch, batch_bytes = [], 0

    def _by_words(self, texts: list[bytes]) -> pa.Array:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = _word_starts(data, text_offsets)
        words = _slices(data, starts).dictionary_encode()
        _, offsets, ids = self._recall(words.dictionary).take(words.indices).buffers()
        return _slices(
            ids, np.frombuffer(offsets, np.int64)[starts.searchsorted(text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        # Probe with the cached words so the hash table is built on the smaller input side.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._whole(
                misses[start : start + _WORD_BATCH_SIZE].to_numpy(zero_copy_only=False)
            )
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _whole(self, texts: Sequence[bytes]) -> pa.Array:
        strings = list(map(decode, texts))
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return _slices(ids, np.cumsum([0, *map(len, id_lists)]) * ID_TYPE.itemsize)


def _worker_encoder(shipped: Broadcast, end_id: int) -> Encoder:
    """Return the worker's encoder, stored in the broadcast value so later tasks reuse its cache."""
    worker_state = shipped.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
    return worker_state["encoder"]


def _word_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces before words, and punctuation after letters."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] >= _VISIBLE)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    # A trailing space in a text does not start a word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _slices(data, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of a buffer between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_safe_to_cache_words(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode a word identically in any context."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return [] if step is None else step.get(sequence_key, [step])

    def is_context_independent(normalizer: dict) -> bool:
        collapse_spaces = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return normalizer == collapse_spaces or normalizer["type"] in (
            "NFC",
            "NFD",
            "Lowercase",
        )

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        split_config = {
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return step == {"type": "Split", **split_config}

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(map(is_context_independent, get_steps("normalizer", "normalizers")))
        and any(map(is_word_splitter, pre_tokenizers[:1]))
        and all(
            s["type"] == "ByteLevel" and not s["add_prefix_space"]
            for s in pre_tokenizers[1:]
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )

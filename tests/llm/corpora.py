"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm.tokens import tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ri mo ne ka lu".split(),
    "bb": "sch ung ei ber zt üh".split(),
    "cc": "жи ра но ст ва ль".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12 34 !!",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301",
    "no\u00a0break\u2003wide\x1cseparator \x85 next\x00null",
    "  leading and trailing  \n\n  it's  ^ ^^ <|endoftext|> \n x",
    "😀 字字字 😀 字字字 😀 字字字",
    "line one\nline one\n \n \nline one\r\nline one",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id key row size serial order group rank start score fingerprint claim time draw turn "
    "counts piece length a.b _slice _matched_key"
).split()


def generate_text(seed, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(random_words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, nulls in every column, and a duplicate row and id."""
    rows = [(n, text, "aa", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, generate_text(50, 60_000), "aa", "web"), (None, None, None, None)]
    rows += [(51, generate_text(51), None, "web"), (52, generate_text(52), "aa", None)]
    rows += [(None, generate_text(53), "aa", "web")]
    return (
        rows
        + [(54, generate_text(54), "aa", "web")] * 2
        + [(54, generate_text(55), "aa", "web")]
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(delivery_path: str, table: str) -> list[dict]:
    return pq.read_table(f"{delivery_path}/{table}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Return the expected token ids by encoding each full text directly and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()

"""Tests for word-level encoding against the reference tokenizer and for token file round trips."""

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martwright.llm import jobs, token_files, tokens
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpora import (
    as_bytes,
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u180e\u200b\u0301",
    *"aZé9Σİ字😀.,^'_",
    *["'s", "'ll", "word", " ^", "<|endoftext|>", "12"],
]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 80_000)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 3000)
    encoder = Encoder(Path(tokenizer_path(name)).read_text(), 7)
    assert encoder.by_word
    for texts in ([], [None], [""], [" "], generate_edge_case_texts(10_000)):
        encoded = encoder(pa.array(texts, pa.binary()))
        assert list(encoded) == list(map(as_bytes, reference_token_ids(name, texts, 7)))


def test_cache_stays_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 50_000)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 3000)
    encoder = Encoder(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(), 7)
    texts = [chr(0x4E00 + n) * 1000 for n in range(100)]
    encoded = encoder(pa.array(texts, pa.binary()))
    assert list(encoded) == list(
        map(as_bytes, reference_token_ids(BYTE_TOKENIZER, texts, 7))
    )
    assert encoder._words.nbytes + encoder._ids.nbytes < 100_000


@pytest.mark.parametrize(
    "change", [{"use_regex": False}, {"add_prefix_space": True}], ids=str
)
def test_other_tokenizers_fall_back_to_full_text_encoding(change):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"] |= change
    encoder = Encoder(json.dumps(config), 0)
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    reference_tokenizer.encode_special_tokens = True
    texts = generate_edge_case_texts(500)
    expected = [as_bytes([*reference_tokenizer.encode(text).ids, 0]) for text in texts]
    assert list(encoder(pa.array(texts, pa.binary()))) == expected


def test_job_matches_reference_tokenizer(spark, sample):
    documents = sorted(
        read_table_rows(sample, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = reference_token_ids(BYTE_TOKENIZER, [row["text"] for row in documents], 2)
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, start, ids in zip(documents, start_offsets, encoded)
    ]
    assert_rows(jobs.token_files(spark, sample), expected)


def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, monkeypatch, slices
):
    monkeypatch.setattr(token_files, "_TOKENS_AT_ONCE", 50)
    output_dir = tmp_path / "a folder é"
    eos_id = 70_000 if slices == 7 else 2
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    manifest = write_token_files(
        docs_df, str(output_dir), tokenizer_path(BYTE_TOKENIZER), eos_id
    )
    assert manifest["dtype"] == ("<u2" if eos_id == 2 else "<u4")
    (output_dir / "tokens-00000000-lost-attempt.bin").write_bytes(b"half")

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encoded = reference_token_ids(
        BYTE_TOKENIZER, [row[1] for row in make_edge_case_rows()], eos_id
    )
    expected = [
        (row[0], as_bytes(ids)) for row, ids in zip(make_edge_case_rows(), encoded)
    ]
    assert_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in docs_df.orderBy("doc_id").collect()
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    for part in manifest["parts"]:
        ids = np.memmap(output_dir / f"{part['name']}.bin", manifest["dtype"], "r")
        offsets = np.memmap(output_dir / f"{part['name']}.idx", "<u8", "r")
        for row, start, end in zip(
            rows[part["first_document"] :], offsets, offsets[1:]
        ):
            assert (as_bytes(ids[start:end]), part["first_token"] + start) == (
                row.ids,
                row.start,
            )


def test_writes_empty_corpus_and_rejects_overwrite(spark, target):
    write_token_files(
        make_documents_df(spark, []), target, tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, target).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), target, tokenizer_path(BYTE_TOKENIZER), 2
        )


def test_raises_on_truncated_file(spark, target):
    manifest = write_token_files(
        make_documents_df(spark, [(1, "a b")]),
        target,
        tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    Path(target, f"{manifest['parts'][0]['name']}.bin").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="does not match its manifest"):
        read_token_files(spark, target).collect()

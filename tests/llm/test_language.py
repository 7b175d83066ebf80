"""Tests for language identification: profile encoding and accuracy on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from martwright.llm import jobs, language
from martwright.llm.language import (
    identify_languages,
    filter_by_language,
    fit_prototypes,
)
from tests.llm.corpora import (
    SYLLABLES,
    assign_fold,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_prototypes(
        with_conflicting_columns(
            make_documents_df(
                spark, [*TRAINING_ROWS, *make_edge_case_rows(), (99, "1 2", "zz")]
            )
        )
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    profiler = language._Profiler(256)

    def encode_letter(letter, rotations):
        bits = np.unpackbits(profiler._letter_vectors([ord(letter)]).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    suffix = f"{generate_text(0, 300)} {''.join(map(chr, range(0x4E00, 0x5100)))}"
    normalized = f" abab é abж {suffix} "
    expected = sum(
        encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        * (1 + round(np.log(freq)))
        for (a, b, c), freq in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )
    profile, num_trigrams, _ = profiler.profile(
        f"ABab, 12 E\u0301\nabЖ!{suffix}".encode()
    )
    assert (profile == expected).all() and num_trigrams == len(normalized) - 2


def test_job_is_accurate_on_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    rows = jobs.document_languages(spark, sample).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, assign_fold(doc_id, 4) == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_documents_are_excluded_from_training(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n), "held" if assign_fold(n, 4) == 2 else "aa")
            for n in range(20)
        ],
    )
    assert jobs.fit_languages(docs).languages == ["aa"]


def test_sampling_is_deterministic_and_keeps_rare_languages(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n), "aa") for n in range(200)] + [(200, "einzig", "bb")],
    )
    first, second = (
        fit_prototypes(docs.repartition(n), texts_per_language=5) for n in (1, 5)
    )
    assert first.languages == ["aa", "bb"]
    assert (first.vectors == second.vectors).all()


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    assert prototypes.languages == list(SYLLABLES)
    rows = identify_languages(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        prototypes,
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter
        assert 0 <= row.score <= has_letter


def test_prediction_uses_full_text(spark, prototypes):
    text = f"{generate_text(1, 5000, 'aa')} {generate_text(2, 20_000, 'cc')}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text, "aa")]), prototypes)
        .first()
        .lang_pred
        == "cc"
    )


def test_repeated_phrase_does_not_dominate_prediction(spark, prototypes):
    docs = make_documents_df(
        spark, [(1, generate_text(7, 300, "bb") + " tari mone" * 400)]
    )
    assert identify_languages(docs, prototypes).first().lang_pred == "bb"
    assert filter_by_language(docs, prototypes).count() == 1


def test_vowel_signs_distinguish_languages_but_are_not_letters_alone(spark):
    # Two synthetic languages with the same Devanagari consonants and different vowel signs.
    def generate_devanagari(seed, vowel_signs):
        return generate_text(seed).translate(
            str.maketrans("trmnklaioeu", "तरमनकल" + vowel_signs)
        )

    vowel_signs = {
        "xx": "\u093e\u093f\u0940\u0941\u0942",
        "yy": "\u0947\u0948\u094b\u094c\u0943",
    }
    training_rows = [
        (n, generate_devanagari(n, vowel_signs[lang]), lang)
        for n, lang in enumerate(list(vowel_signs) * 5)
    ]
    texts = [
        generate_devanagari(-1, vowel_signs["xx"]),
        generate_devanagari(-1, vowel_signs["yy"]),
        "\u2764\ufe0f 1\u0301 \u093e",
    ]
    model = fit_prototypes(make_documents_df(spark, training_rows))
    predictions = identify_languages(make_documents_df(spark, enumerate(texts)), model)
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(0, "xx"), (1, "yy"), (2, "und")]
    )


def test_filter_drops_unknown_and_excluded_languages(spark, prototypes):
    rows = [(0, "rimo"), (1, generate_text(-1), "bb"), (2, generate_text(-2, 30, "bb"))]
    rows += [(3, "αβγ δεζ ηθι κλμ"), (4, "42"), (5, None)]
    # Same alphabet as the first language, but different syllables.
    rows += [(6, generate_text(6, 300).translate(str.maketrans("rmnl", "mnlr")))]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_rows(
        filter_by_language(docs, prototypes), docs.filter("doc_id < 3").collect()
    )
    assert_rows(filter_by_language(docs, prototypes, ["bb"]).select("doc_id"), [(2,)])


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_prototypes(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(filter_by_language(docs, empty_model).select("doc_id"), [(1,)])

"""Tests for license scanning on texts with injected notices. The altered notices are synthetic."""

import random
import textwrap

import numpy as np
import pytest

from martwright.llm import jobs, licenses
from martwright.llm.license_notices import CUE_WORDS, NOTICES
from martwright.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

SHORT_NOTICES = {
    "All rights reserved.": ("All-Rights-Reserved", "exact"),
    "Licensed under the MIT License.": ("MIT", "variant"),
    "Released under the ISC License.": ("ISC", "exact"),
    "Licensed under CC BY 4.0.": ("CC-BY-4.0", "exact"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "exact"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "exact",
    ),
}


def scan_texts(spark, texts, **options):
    scanned = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return [row.licenses for row in scanned.orderBy("doc_id").collect()]


def generate_texts_with_notices(count):
    """Yield (text, expected findings): one to three short notices amid words from other templates."""
    rng = random.Random(0)
    fillers = f"{generate_text(0, 20)} general public creative commons international identifier".split()
    for _ in range(count):
        notices = rng.choices(list(SHORT_NOTICES), k=rng.randint(1, 3))
        text = " ".join(
            [*rng.choices(fillers, k=20), *notices, *rng.choices(fillers, k=20)]
        )
        yield text, [SHORT_NOTICES[notice] for notice in notices]


def test_job_matches_literal_search(spark, sample):
    expected = []
    for row in read_table_rows(sample, "documents"):
        names = [
            name for name, notice in NOTICES for _ in range(row["text"].count(notice))
        ]
        expected += [
            (row["doc_id"], name, name and "exact") for name in names or [None]
        ]
    assert len({name for _, name, _ in expected}) > 3
    findings = jobs.license_findings(spark, sample)
    assert_rows(findings.select("doc_id", "license", "verdict"), expected)


def test_distinguishes_similar_notices(spark):
    def inject_notice(seed, notice):
        comment = textwrap.indent(
            textwrap.fill(notice.upper(), 50, break_on_hyphens=False), " * "
        )
        return f"{generate_text(seed, seed * 20)}\n{comment if seed % 2 else notice}\n{generate_text(-seed, seed)}"

    cases = [
        (name, inject_notice(seed, notice))
        for name, notice in NOTICES
        for seed in range(6)
    ]
    findings = scan_texts(spark, [text for _, text in cases])
    assert [[finding[:2] for finding in row] for row in findings] == [
        [(name, "exact")] for name, _ in cases
    ]


def test_detects_short_and_adjacent_notices_in_any_context(spark):
    texts, expected = zip(*generate_texts_with_notices(3000))
    assert [
        [finding[:2] for finding in row] for row in scan_texts(spark, texts)
    ] == list(expected)


def test_findings_match_exhaustive_template_alignment():
    scanner, exhaustive = (
        licenses._Scanner(list(NOTICES), CUE_WORDS, 0.8) for _ in range(2)
    )
    exhaustive._vocabulary.greatest_similarities = lambda words, position: np.ones(
        len(NOTICES)
    )
    for text, _ in generate_texts_with_notices(200):
        assert scanner(text.encode()) == exhaustive(text.encode())


def test_matches_full_notice_at_any_distance_from_another(spark):
    cases = [(notice, gap) for notice in SHORT_NOTICES for gap in range(40)]
    findings = scan_texts(
        spark,
        [
            f"All rights reserved. {generate_text(gap, gap)} {notice}"
            for notice, gap in cases
        ],
    )
    expected = [
        [("All-Rights-Reserved", "exact"), SHORT_NOTICES[notice]] for notice, _ in cases
    ]
    assert [[finding[:2] for finding in row] for row in findings] == expected
    assert all(finding.saving > 0.3 for row in findings for finding in row)


def test_wording_differences_determine_verdict(spark):
    cases = {
        "Distributed under the MIT License.": (
            "MIT",
            "variant",
            "-released +distributed",
        ),
        "Released under the MIT Licence.": ("MIT", "variant", "-license +licence"),
        "Licensed under the Apache License, Version 2": ("Apache-2.0", "exact", ""),
        "Licensed under the Apache License, Version 1.1": (
            "Apache-2.0",
            "altered",
            "-2 +1.1",
        ),
        "It is not released under the MIT License.": ("MIT", "altered", "+not"),
    }
    findings = scan_texts(
        spark,
        [*cases, "My driving license is under the mat, and the seat is reserved."],
    )
    actual = [[(f.license, f.verdict, f.differences) for f in row] for row in findings]
    assert actual == [*([verdict] for verdict in cases.values()), []]


def test_detects_one_line_notices_with_any_prefix(spark):
    titles = {
        "the GNU General Public License, version 3": "GPL-3.0",
        "the GNU General Public License v2": "GPL-2.0",
        "the terms of the GNU General Public License, version 3": "GPL-3.0",
        "the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "the GNU Affero General Public License, version 3": "AGPL-3.0",
        "the Apache 2.0 License": "Apache-2.0",
        "the Apache License 2.0": "Apache-2.0",
        "the Mozilla Public License, version 2.0": "MPL-2.0",
        "the BSD 3-Clause Licence": "BSD-3-Clause",
        "the Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "the MIT License": "MIT",
    }
    prefixes = ["Licensed", "Released", "Our code is made available"]
    cases = [
        (f"{prefix} under {title}.", name)
        for title, name in titles.items()
        for prefix in prefixes
    ]
    findings = scan_texts(
        spark,
        [
            f"{generate_text(notice, 30)} {notice} {generate_text(name, 30)}"
            for notice, name in cases
        ],
    )
    assert [[finding.license for finding in row] for row in findings] == [
        [name] for _, name in cases
    ]
    assert all(finding.verdict != "altered" for (finding,) in findings)


def test_negating_or_restricting_prefix_marks_notice_altered(spark):
    cases = {
        "It is not released under": "+not",
        "It is not currently released under": "+not",
        "It is no longer released under": "+no +longer",
        "It is not released under the terms of": "+not -under +of",
        "This work is only partly licensed under": "+only +partly",
    }
    findings = scan_texts(
        spark,
        [f"{prefix} the GNU General Public License, version 3." for prefix in cases],
    )
    actual = [[(f.license, f.verdict, f.differences) for f in row] for row in findings]
    assert actual == [[("GPL-3.0", "altered", diff)] for diff in cases.values()]
    assert (
        scan_texts(spark, ["Released only under the BSD 2-Clause License."])[0][
            0
        ].verdict
        == "altered"
    )


def test_end_of_notice_is_not_treated_as_prefix_of_next(spark):
    (findings,) = scan_texts(
        spark, ["Licensed under CC BY 4.0. Under the BSD 2-Clause License."]
    )
    assert [finding[:2] for finding in findings] == [
        ("CC-BY-4.0", "exact"),
        ("BSD-2-Clause", "exact"),
    ]


def test_reports_offsets_of_all_notices_in_long_text(spark):
    notices = [
        "All rights reserved",
        "All rights reserved",
        "Released under the MIT License",
    ]
    text = f"é😀 {generate_text(1, 100_000)} {'. '.join(notices)}."
    (findings,) = scan_texts(spark, [text])
    assert [text[finding.start : finding.end] for finding in findings] == notices
    assert all(finding.saving > 0.3 and finding.similarity == 1 for finding in findings)


def test_similarity_bound_only_prunes_blocks_that_cannot_match():
    scanner = licenses._Scanner(list(NOTICES), CUE_WORDS, 0.8)
    rng = random.Random(0)
    for injected in scanner._templates:
        corrupted = [
            rng.choices([word, "x", "license"], [8, 1, 1])[0] for word in injected.words
        ]
        words = [
            *generate_text(1, 30).split(),
            *corrupted,
            *generate_text(2, 30).split(),
        ]
        position = rng.randrange(len(words))
        bounds = scanner._vocabulary.greatest_similarities(words, position)
        for template, bound in zip(scanner._templates, bounds):
            window = words[
                max(position - template.reach, 0) : position + template.reach
            ]
            assert (
                licenses._similarity(
                    template, licenses._align(template.words, window)[2]
                )
                <= bound
            )
    unrelated_words = "you need a license to drive here".split() * 100
    assert scanner._vocabulary.greatest_similarities(unrelated_words, 353).max() < 0.8


def test_custom_templates_require_cue_word(spark):
    custom_templates = [("House", "Shared on the terms of the house.")]
    assert (
        scan_texts(
            spark, [custom_templates[0][1]], templates=custom_templates, cues={"terms"}
        )[0][0].license
        == "House"
    )
    with pytest.raises(ValueError, match="cue"):
        scan_texts(spark, [], templates=custom_templates)


def test_edge_case_rows_pass_through_without_findings(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert_rows(scan_licenses(docs), [(*row, []) for row in docs.collect()])
    assert scan_texts(spark, []) == []

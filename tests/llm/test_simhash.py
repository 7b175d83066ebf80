"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash

from martwright.llm import jobs
from martwright.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, measured


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    bit_columns = zip(
        *(
            f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def signed(value):
    return value - 2**64 * (value >> 63)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_groups(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a, b in itertools.combinations(list(components), 2):
        if hamming_distance(a, b) <= 2:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_job_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert_rows(jobs.simhash_groups(spark, sample), expected)


@pytest.mark.parametrize(
    ("limit", "segment_bits"), [(0, 2), (1, 4), (2, 2), (2, 32), (3, 8)]
)
def test_grid_join_finds_all_near_duplicate_pairs(spark, limit, segment_bits):
    rng = random.Random(limit)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(250):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 33, 62, 63], rng.randint(1, 3)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(map(signed, set(fingerprints)))
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= limit
    ]
    assert_rows(
        find_near_duplicate_pairs(fingerprints_df, limit, segment_bits), expected
    )


def make_near_duplicate_chain():
    """Yield documents that each change one more word, so the first and last match only transitively."""
    tokens = generate_text(1, 1500).split()
    for step in range(30):
        tokens[step * 40] = "changed"
        yield 200 - step, " ".join(tokens), "aa", "web"


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicate_chain()]
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a in expected
        for b in expected
    )
    assert_rows(
        near_duplicate_groups(with_conflicting_columns(make_documents_df(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (7, "a b c"),
        (3, "A  b\nC"),
        (3, "A  b\nC"),
        (None, "a b c"),
        (3, "other words"),
    ]
    rows += [(9, None), (8, ""), (None, "no id at all"), (None, "no id at all")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "A  b\nC"), (3, "other words"), (8, ""), (None, "no id at all")]
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(make_documents_df(spark, expected)).collect(),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_deduplication_does_not_broadcast_grid_cells(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(200)])
    with measured(spark) as sum_metric:
        assert drop_near_duplicates(docs_df).count() == 200
    assert sum_metric("number of output rows", "BroadcastExchange") <= 5 * 200


def test_grouping_does_not_broadcast_grid_cells(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(200)])
    with measured(spark) as sum_metric:
        assert (
            near_duplicate_groups(docs_df).filter("doc_id = component_id").count()
            == 200
        )
    assert sum_metric("number of output rows", "BroadcastExchange") <= 5 * 200


def test_grouping_does_not_broadcast_per_document_tables(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 150, 30)) for n in range(200)]
    )
    with measured(spark) as sum_metric:
        groups = (
            near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
        )
    assert_rows(groups, [(n, n % 150) for n in range(200)])
    assert sum_metric("number of output rows", "BroadcastExchange") == 0

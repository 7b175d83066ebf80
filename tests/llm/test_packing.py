"""Tests for sequence packing: layout validity, packing efficiency and token ID round trips."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import jobs
from martwright.llm.configurations import (
    plan_sequences,
    round_up_lengths,
    solve_configurations,
)
from martwright.llm.packing import assemble_sequences, pack_pieces
from martwright.llm.tokens import split_into_pieces, tokenizer_path
from tests.llm.corpora import (
    as_bytes,
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

WORD_TOKENIZER = "word_bpe_49k.json"


def count_sequences(rows, capacity):
    """Return the sequence count, asserting that IDs and offsets are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def count_planned_sequences(histogram, capacity, groups=512):
    runs = plan_sequences(histogram, capacity, groups, 1 / 16)
    packed_counts = Counter()
    for run in runs:
        assert (
            capacity - sum(length * copies for length, copies in run.contents)
            == run.free
            >= 0
        )
        for length, copies in run.contents:
            packed_counts[length] += copies * run.count
    assert packed_counts == histogram
    return sum(run.count for run in runs)


def test_groups_have_equal_cardinality_and_round_up():
    # The groups are [9, 8, 8], [8, 7, 5], [5, 5, 5], [5, 5, 5] and [4, 3, 3].
    demand = round_up_lengths({9: 1, 8: 3, 7: 1, 5: 7, 4: 1, 3: 2}, cardinality=3)
    assert list(demand.items()) == [(9, 3), (8, 3), (5, 6), (4, 3)]


@pytest.mark.parametrize("seed", range(5))
def test_linear_program_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = np.array(sorted(rng.sample(range(21, 70), 3), reverse=True))
    demand = np.array([rng.randint(10**5, 10**6) for _ in sizes], float)
    feasible = [
        c for c in itertools.product(range(5), repeat=3) if 0 < sizes @ c <= 100
    ]
    bases = (np.array(basis).T for basis in itertools.combinations(feasible, 3))
    solutions = [
        np.linalg.solve(b, demand) for b in bases if abs(np.linalg.det(b)) > 0.5
    ]
    configurations, usage_counts = solve_configurations(sizes, demand, 100)
    assert usage_counts @ configurations == pytest.approx(demand)
    assert usage_counts.sum() == pytest.approx(
        min(s.sum() for s in solutions if s.min() >= 0), rel=4e-4
    )


def test_configurations_beat_best_fit_on_its_worst_case():
    # On this input, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    scale = 10**9
    histogram = {510: 6 * scale, 270: 6 * scale, 260: 6 * scale, 230: 12 * scale}
    assert count_planned_sequences(histogram, 1000, groups=30) == 9 * scale


@pytest.mark.parametrize("scale", [1, 10**7])
def test_lognormal_lengths_pack_near_optimally(scale):
    lengths = np.random.default_rng(0).lognormal(5, 1, 20_000).astype(int) % 512 + 1
    histogram = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(histogram, 512) <= 1.005 * scale * lengths.sum() / 512
    )


def test_reclaims_capacity_lost_to_rounding():
    # One group per four lengths, the same ratio as 512 groups at a capacity of 2,048.
    lengths = np.random.default_rng(0).lognormal(5, 1, 20_000).astype(int) % 512 + 1
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 512, groups=128)
        <= 1.002 * lengths.sum() / 512
    )


@pytest.mark.parametrize("seed", range(40))
def test_random_histograms_produce_valid_plans(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 17, 100, 2048])
    lengths = (rng.randint(1, capacity) for _ in range(rng.randint(1, 60)))
    histogram = {length: rng.choice([1, 2, 50, 10**11]) for length in lengths}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_planned_sequences(histogram, capacity, rng.choice([7, 512]))
        <= 2.4 * total_tokens / capacity + 1
    )


def test_job_matches_reference_tokenizer(spark, sample):
    documents = read_table_rows(sample, "documents")
    expected = [
        (row["doc_id"], start // 2048, start, len(piece), zlib.crc32(as_bytes(piece)))
        for row, ids in zip(
            documents,
            reference_token_ids(WORD_TOKENIZER, [row["text"] for row in documents], 0),
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    rows = jobs.packed_sequences(spark, sample).collect()
    assert_rows([row[:5] for row in rows], expected)
    assert count_sequences(rows, 2048) <= 1.01 * sum(row.length for row in rows) / 2048


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        tokenizer_path(WORD_TOKENIZER),
        0,
        96,
    )
    packed_df = pack_pieces(pieces_df, 96, ["doc_id", "piece"])
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 96)
    assert {(row.serial, row.order, row["a.b"]) for row in rows} == {
        ("serial", "order", "a.b")
    }
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in rows
    ]
    encoded = zip(
        make_edge_case_rows(),
        reference_token_ids(
            WORD_TOKENIZER, [row[1] for row in make_edge_case_rows()], 0
        ),
    )
    expected = [
        (row[0], start, as_bytes(ids[start : start + 96]))
        for row, ids in encoded
        for start in range(0, len(ids), 96)
    ]
    assert_rows(actual, expected)


def test_preserves_phase_order_with_skewed_lengths(spark, slices):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 30, id % 97 + 1) AS length"
    )
    rows = pack_pieces(pieces_df, 100, ["id"], phases=3).collect()
    phases = ([], [], [])
    prefix_sum = 0
    total_tokens = sum(row.length for row in rows)
    for row in sorted(rows):
        phases[prefix_sum // (total_tokens // 3 + 1)].append(row)
        prefix_sum += row.length
    baseline_count = sum(
        best_fit_decreasing([row.length for row in phase], 100) for phase in phases
    )
    assert count_sequences(rows, 100) <= baseline_count
    first, middle, last = ([row.sequence_id for row in phase] for phase in phases)
    assert max(first) < min(middle) and max(middle) < min(last)


def test_lengths_out_of_range(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (5,)], "length int")
    assert_rows(
        pack_pieces(pieces_df, 5, ["length"]), [(None,) * 3, (0, None, None), (5, 0, 0)]
    )
    assert pack_pieces(pieces_df.filter(lit(False)), 5, ["length"], phases=2).isEmpty()
    with pytest.raises(ValueError, match="longer than"):
        pack_pieces(pieces_df, 4, ["length"])

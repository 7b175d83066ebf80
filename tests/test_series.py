"""Tests for consecutive run detection and time series gap filling."""

import itertools
import random

from pyspark.sql.functions import lit

from martwright.operators.series import find_consecutive_runs, fill_gaps
from tests.support import assert_rows


def test_runs_are_merged_across_partitions(spark, slices):
    rng = random.Random(slices)
    values_by_key = {
        "restless": [rng.choice(["a", "b", None]) for _ in range(400)],
        "steady": ["a"] * 200 + [None] * 200 + ["a"],
        **{f"key{n}": rng.choices("ab", k=rng.randint(1, 5)) for n in range(100)},
    }
    events, expected = [], []
    for key, values in values_by_key.items():
        # Three events share each timestamp, so some runs have zero duration.
        events += [(key, n // 3, n, value) for n, value in enumerate(values)]
        start = 0
        for run_number, (value, group) in enumerate(itertools.groupby(values), 1):
            end = start + len(list(group))
            next_time = end // 3 if end < len(values) else None
            expected.append(
                (key, run_number, value, start // 3, next_time, end - start)
            )
            start = end
    rng.shuffle(events)
    df = spark.createDataFrame(events, "key string, time int, number int, value string")
    assert_rows(find_consecutive_runs(df, "key", ["time", "number"], "value"), expected)


def test_fill_gaps_forward_fills_rows_with_zeroed_measures(spark):
    series_df = spark.createDataFrame(
        [("a", 2, 5, "x"), ("a", 4, 7, "y"), (None, 5, 1, "z")],
        "g string, t int, n int, tag string",
    )
    filled_df = fill_gaps(
        series_df, ["g"], "t", zeroed=["n"], first=lit(1), last=lit(5)
    )
    group_a_rows = [(1, 0, "x"), (2, 5, "x"), (3, 0, "x"), (4, 7, "y"), (5, 0, "y")]
    null_group_rows = [(None, t, int(t == 5), "z") for t in range(1, 6)]
    assert_rows(filled_df, [("a", *row) for row in group_a_rows] + null_group_rows)
    assert fill_gaps(series_df, ["g"], "t").count() == 4

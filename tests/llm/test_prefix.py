"""Tests for prefix sums and for serializing Python task code to executors."""

import subprocess
import sys
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from martwright.llm.prefix import with_prefix_sums
from martwright.llm.quality_model import FeatureHasher
from tests.support import assert_rows


def test_prefix_sums_accumulate_across_slices(spark, slices):
    df = spark.range(500).selectExpr("id % 3 AS kind", "id", "id % 7 AS size")
    result_df, totals = with_prefix_sums(
        df, ["kind", "id"], {"at": col("size"), "n": lit(1)}
    )
    sorted_rows = sorted(map(tuple, df.collect()))
    prefix_sums = list(accumulate((row[2] for row in sorted_rows), initial=0))
    assert_rows(
        result_df, [(*row, prefix_sums[n], n) for n, row in enumerate(sorted_rows)]
    )
    assert totals == {"at": prefix_sums[-1], "n": 500}


def test_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)(b'one')[0]))"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(FeatureHasher().of),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"3"

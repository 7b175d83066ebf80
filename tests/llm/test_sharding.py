"""Tests for minimax sharding against a dynamic programming reference."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from martwright.llm import jobs, sharding
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = np.array(list(accumulate(sizes, initial=0)))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.maximum(best, prefix_sums[:, None] - prefix_sums).min(axis=1)
    return best[-1]


def check_layout(rows, group_key):
    """Assert that slots are contiguous and no group spans shards, then return the shard sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = defaultdict(int)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_key(row)].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    return [shard_sizes[shard_id] for shard_id in range(len(shard_sizes))]


def shard(df, num_shards):
    return sharding.assign_shards(df, num_shards, col("size"), col("group"), col("id"))


@pytest.mark.parametrize(
    ("groups", "shards"), [(600, 7), (600, 40), (9, 9), (3, 5), (50, 1)]
)
def test_minimises_max_shard_size(spark, monkeypatch, groups, shards):
    monkeypatch.setattr(sharding, "PAGE", 6)
    rng = random.Random(shards)
    sizes = [int(30 * rng.paretovariate(1.6)) for _ in range(groups)]
    rows = [(n, n, size) for n, size in enumerate(sizes)]
    sharded_rows = shard(
        spark.createDataFrame(rows, "id long, group long, size long"), shards
    ).collect()
    shard_sizes = check_layout(sharded_rows, lambda row: row.group)
    assert max(shard_sizes) == optimal_max_shard_size(sizes, shards)
    assert len(shard_sizes) == min(groups, shards)
    shard_ids = [row.shard for row in sorted(sharded_rows)]
    assert shard_ids == sorted(shard_ids)


def test_skewed_group_leaves_other_shards_balanced(spark, slices):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 7000, id) AS group", "10L AS size"
    )
    *other_sizes, max_size = sorted(
        check_layout(shard(df, 10).collect(), lambda row: row.group)
    )
    assert max_size == 30_010
    assert len(other_sizes) == 9 and max(other_sizes) < 1.2 * min(other_sizes)


def test_job_assigns_duplicate_texts_to_same_shard(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample, "documents")
    }
    rows = jobs.balanced_shards(spark, sample).collect()
    shard_sizes = check_layout(rows, lambda row: texts[row.doc_id])
    assert len(shard_sizes) == 40 and min(shard_sizes) > 0.4 * max(shard_sizes)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("shard", lit("replaced"))
    sharded_df = sharding.assign_shards(
        docs_df, 3, length("text"), col("text"), col("doc_id")
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.drop("shard", "slot"), docs_df.drop("shard").collect())
    for shard_id in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_empty_input_returns_no_shards(spark):
    assert shard(
        spark.createDataFrame([], "id long, group long, size long"), 4
    ).isEmpty()

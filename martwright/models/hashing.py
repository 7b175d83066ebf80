"""Feature hashing that encodes all tokens as sparse vectors without building a vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    arrow_udf,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.functions import ColumnOrName

# Every task holds one model weight per bucket. This cap bounds memory at the cost of collisions.
MAX_BUCKETS = 2**22


def choose_bucket_count(
    df: DataFrame, tokens_col: str, buckets_per_token: int = 16
) -> int:
    """Choose a bucket count so that about one in ``buckets_per_token`` distinct tokens collides."""
    count_df = df.select(explode(tokens_col).alias("token")).agg(
        approx_count_distinct("token")
    )
    return min(buckets_per_token * (count_df.first()[0] + 64), MAX_BUCKETS)


def hash_bucket(token: ColumnOrName, num_buckets: int) -> Column:
    return pmod(xxhash64(token), lit(num_buckets)).cast("int")


def collect_occupied_buckets(
    df: DataFrame, tokens_col: str, num_buckets: int
) -> np.ndarray:
    """Collect the sorted indices of non-empty buckets (at most ``num_buckets``) to the driver."""
    occupied_df = df.select(
        explode(_bucket_indices(tokens_col, num_buckets)).alias("bucket")
    ).distinct()
    return np.sort(occupied_df.toArrow()["bucket"].to_numpy())


def hashed_vector(tokens_col: str, num_buckets: int, *numeric_cols: Column) -> Column:
    """Build a sparse vector with a 1 in each token's bucket, followed by ``numeric_cols``."""
    return _sparse_vector(
        _bucket_indices(tokens_col, num_buckets), num_buckets, *numeric_cols
    )


def packed_vector(
    tokens_col: str, num_buckets: int, occupied: np.ndarray, *numeric_cols: Column
) -> Column:
    """Build a :func:`hashed_vector` with the empty buckets removed.

    ``occupied`` must come from :func:`collect_occupied_buckets` on the same rows.
    """

    @arrow_udf("array<int>")
    def reindex(indices: pa.Array) -> pa.Array:
        packed_indices = np.searchsorted(occupied, indices.values.to_numpy())
        return pa.ListArray.from_arrays(
            indices.offsets, pa.array(packed_indices, pa.int32())
        )

    return _sparse_vector(
        reindex(_bucket_indices(tokens_col, num_buckets)), len(occupied), *numeric_cols
    )


def _bucket_indices(tokens_col: str, num_buckets: int) -> Column:
    return array_sort(
        array_distinct(transform(tokens_col, lambda t: hash_bucket(t, num_buckets)))
    )


def _sparse_vector(indices: Column, num_buckets: int, *numeric_cols: Column) -> Column:
    numeric_indices = array(*(lit(num_buckets + i) for i in range(len(numeric_cols))))
    # Spark SQL has no sparse vector constructor, but it can parse one from JSON.
    fields = struct(
        lit(0).alias("type"),
        lit(num_buckets + len(numeric_cols)).alias("size"),
        concat(indices, numeric_indices).alias("indices"),
        concat(array_repeat(lit(1.0), size(indices)), array(*numeric_cols)).alias(
            "values"
        ),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

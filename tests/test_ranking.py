"""Tests comparing the distributed ranking operators with Spark built-ins across partitionings."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    median,
    ntile,
    row_number,
    when,
)

from martwright.operators import ranking
from martwright.operators.ranking import RunningTotal
from tests.support import assert_rows


def make_skewed_df(spark, size):
    """Build a DataFrame with half its rows in one group, mostly tied values and some nulls."""
    return spark.range(size).selectExpr(
        "string(id) AS id",
        "if(id % 2 = 0, 'hot', nullif(string(id % 7), '3')) AS team",
        "CASE WHEN id % 11 = 5 THEN NULL WHEN id % 3 > 0 THEN 1 ELSE hash(id) % 50 END AS value",
    )


def assert_ntiles_match(df):
    measures = {"up": col("value"), "down": -col("value")}
    expected = df
    for name, measure in measures.items():
        window = Window.partitionBy(isnull("value")).orderBy(measure, "id")
        expected = expected.withColumn(
            name, when(measure.isNotNull(), ntile(5).over(window))
        )
    assert_rows(ranking.with_ntiles(df, measures, "id", 5), expected.collect())


def test_ntiles_match_window_function(spark, slices):
    assert_ntiles_match(make_skewed_df(spark, 1003))


@pytest.mark.parametrize("size", [0, 1, 2, 4, 5, 7, 9])
def test_ntiles_handle_small_inputs_and_uneven_buckets(spark, size):
    assert_ntiles_match(make_skewed_df(spark, size))


def test_medians_match_builtin_median(spark, slices):
    df = make_skewed_df(spark, 1000)
    actual = ranking.compute_medians(
        df, ["team"], {"middle": col("value") * 3}, col("id"), "n"
    )
    expected = df.groupBy("team").agg(count("value"), median(col("value") * 3))
    assert_rows(actual, expected.collect())


def test_running_totals_match_window_functions(spark, slices):
    df = make_skewed_df(spark, 1000)
    order_by = [desc("value"), "id"]
    totals = {
        "sum": RunningTotal(col("value")),
        "place": RunningTotal(lit(1), within=("team",)),
    }
    expected = df.select(
        "*",
        F.sum("value").over(Window.orderBy(*order_by)),
        row_number().over(Window.partitionBy("team").orderBy(*order_by)),
    )
    assert_rows(ranking.with_running_totals(df, order_by, totals), expected.collect())


def test_skewed_group_is_split_across_partitions(spark, slices):
    sorted_df = ranking.sort_into_partitions(
        make_skewed_df(spark, 20_000), ["team", "value", "id"]
    )
    max_rows = (
        sorted_df.groupBy(ranking.PARTITION_ID).count().agg(F.max("count")).first()[0]
    )
    assert max_rows <= 2 * 20_000 / slices

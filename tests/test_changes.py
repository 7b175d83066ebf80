"""Applying the change feed over several runs, with repeats, late images and stops."""

import pytest

from martwright import open_layer
from martwright.plans import changes
from martwright.schema import ORDER_UPDATES
from martwright.sources.folders import Folder
from tests.deliveries import generate_messy_rows
from tests.support import assert_rows, query, write_delivery


@pytest.fixture(scope="module")
def instalments(tmp_path_factory):
    """The messy delivery three times over, each with a third of the feed."""
    rows = generate_messy_rows(seed=1)
    parts = [{**rows, ORDER_UPDATES: rows[ORDER_UPDATES][n::3]} for n in range(3)]
    return [
        write_delivery(tmp_path_factory.mktemp("instalment"), part) for part in parts
    ]


@pytest.mark.parametrize("job", [changes.upsert_orders, changes.refresh_daily_metrics])
def test_a_feed_in_instalments_gives_the_same_table(
    spark, job, instalments, messy, target, monkeypatch
):
    monkeypatch.setattr("martwright.sources.store.MAX_PIECES", 2)
    for source in [*instalments, instalments[0]]:
        result = job(spark, source, target)
    expected = query(messy, job.__name__)
    # The last column tells what the runs did, which does depend on how the feed was cut.
    assert_rows([row[:-1] for row in result.collect()], [row[:-1] for row in expected])


@pytest.mark.parametrize(
    "job",
    [
        changes.insert_absent_orders,
        changes.upsert_orders,
        changes.refresh_daily_metrics,
    ],
)
def test_a_rerun_after_a_stop_gives_the_same_table(
    spark, job, messy, target, monkeypatch
):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "create_text", stop)
        job(spark, messy, target)
    assert_rows(job(spark, messy, target), query(messy, job.__name__))


@pytest.mark.parametrize(
    "job", [changes.insert_absent_orders, changes.refresh_daily_metrics]
)
def test_the_same_feed_again_changes_nothing(spark, job, messy, target):
    first = job(spark, messy, target).collect()
    assert_rows(job(spark, messy, target), first)


def test_only_touched_dates_are_recomputed(spark, six_orders, tmp_path, target):
    changes.refresh_daily_metrics(spark, six_orders, target)
    feed = [
        (1, "2018-03-01", "o3", "c3", "canceled", "2017-01-02"),
        (2, "2018-03-01", "o6", "c6", "delivered", "2018-02-05"),
    ]
    # Without any items, every date that is recomputed loses its GMV.
    feed_only = write_delivery(tmp_path / "feed", {ORDER_UPDATES: feed})
    changes.refresh_daily_metrics(spark, feed_only, target)
    mart = open_layer(spark, target, "incremental").read("daily_metrics")
    assert_rows(
        mart.selectExpr("string(date)", "orders", "gmv", "refreshed"),
        [
            ("2017-01-01", 1, 660, False),
            ("2017-01-20", 1, None, False),
            ("2018-02-05", 2, None, True),
        ],
    )


def test_a_merge_rewrites_only_the_months_it_changes(
    spark, six_orders, tmp_path, target
):
    def folders():
        return set(
            open_layer(spark, target, "keyed").snapshot().paths(changes.CURRENT_ORDERS)
        )

    changes.upsert_orders(spark, six_orders, target)
    before = folders()
    feed = {ORDER_UPDATES: [(1, "2018-03-01", "o6", "c6", "canceled", "2017-01-05")]}
    merged = changes.upsert_orders(
        spark, write_delivery(tmp_path / "feed", feed), target
    )
    assert_rows(
        merged.groupBy("merge_action").count(), [("unchanged", 5), ("updated", 1)]
    )
    assert [folder[-10:] for folder in before & folders()] == ["2017-01-01"]

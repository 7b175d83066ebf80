"""Streaming tables match their batch queries regardless of batching, failures and restarts."""

import itertools
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright import open_layer
from martwright.schema import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.folders import Folder
from martwright.sources.staging import staged_path
from martwright.sources.store import RETENTION_SETTING
from martwright.streaming import jobs, reviews
from martwright.streaming.batches import read_landing_stream
from tests.deliveries import SIX_ORDERS, generate_messy_rows
from tests.support import (
    to_arrow_table,
    assert_rows,
    at,
    measured,
    query,
    session_settings,
    write_delivery,
)

INPUT_TABLES_BY_JOB = {
    jobs.stream_daily_sales: [ORDER_UPDATES],
    jobs.stream_order_funnel: [ORDER_UPDATES],
    jobs.stream_missed_promises: [ORDER_UPDATES],
    jobs.stream_category_sales: [ITEMS],
    jobs.stream_customer_cohorts: [ORDERS],
    jobs.stream_rolling_nps: [REVIEWS],
    jobs.stream_late_delivery_reviews: [ORDER_UPDATES, REVIEWS],
}

GROWING_STATE_JOBS = [
    jobs.stream_daily_sales,
    jobs.stream_order_funnel,
    jobs.stream_load_order_items,
    jobs.stream_category_sales,
    jobs.stream_customer_cohorts,
    jobs.stream_late_delivery_reviews,
]


class LandingZone:
    """Write files to a landing directory and run streaming jobs with one file per micro-batch."""

    def __init__(self, spark, landing_dir, target):
        self.spark = spark
        self.folder = str(landing_dir)
        self.target = target
        self.numbers = itertools.count()

    def add(self, table, *rows):
        table_dir = Path(staged_path(self.folder, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark skips underscore-prefixed files, so a running query never reads a partial write.
        pq.write_table(to_arrow_table(table, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{next(self.numbers)}.parquet")

    def run(self, job, source):
        return job(
            self.spark, source, self.target, landing=self.folder, files_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path, target):
    # Use few shuffle partitions, since each one commits a state store in every micro-batch.
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield LandingZone(spark, tmp_path / "landing", target)


def run_with_restarts(landing, job, source, tables, monkeypatch):
    """Stream the messy rows in four batches, failing once before and once after a commit."""
    rows = generate_messy_rows(seed=1)
    original_create_text = Folder.create_text
    monkeypatch.setattr("martwright.sources.store.MAX_PIECES", 2)

    def add_batch(batch_index):
        for table in tables:
            landing.add(table, *rows[table][batch_index::4])

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    add_batch(0)
    landing.run(job, source)
    add_batch(1)
    for failing_commit in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Folder, "create_text", failing_commit)
            landing.run(job, source)
    add_batch(2)
    add_batch(3)
    return landing.run(job, source)


@pytest.mark.parametrize("job", INPUT_TABLES_BY_JOB)
def test_restarts_do_not_lose_or_duplicate_rows(landing, job, messy, monkeypatch):
    expected = query(messy, job.__name__)
    assert expected
    assert_rows(
        run_with_restarts(landing, job, messy, INPUT_TABLES_BY_JOB[job], monkeypatch),
        expected,
    )


def test_each_valid_item_key_is_loaded_once(spark, landing, messy, target, monkeypatch):
    loaded_df = run_with_restarts(
        landing, jobs.stream_load_order_items, messy, [ITEMS], monkeypatch
    )

    rows = generate_messy_rows(seed=1)
    orders, products, sellers = (
        {row[0] for row in rows[parent]} - {None}
        for parent in (ORDERS, PRODUCTS, SELLERS)
    )
    valid_rows = {
        row
        for row in rows[ITEMS]
        if row[0] in orders
        and row[1] is not None
        and row[2] in products
        and row[3] in sellers
    }
    assert_rows(loaded_df.select(*ITEMS.key), {row[:2] for row in valid_rows})
    assert set(map(tuple, loaded_df.collect())) <= valid_rows
    quarantine_df = open_layer(spark, target, "live_order_items").read(
        ITEMS.quarantine_name
    )
    assert_rows(
        quarantine_df.drop("reason"),
        [row for row in rows[ITEMS] if row not in valid_rows],
    )


def test_large_item_batches_are_validated_by_key(
    spark, landing, six_orders, monkeypatch
):
    def make_items(item_ids, product_id, price):
        return [("o1", item_id, product_id, "s1", None, price) for item_id in item_ids]

    monkeypatch.setattr("martwright.operators.joins.SMALL_TABLE_BYTES", -1)
    landing.add(
        ITEMS, *make_items(range(1000), "p1", 9), *make_items([1000], "unknown", 1)
    )
    landing.run(jobs.stream_load_order_items, six_orders)
    landing.add(ITEMS, *make_items(range(995, 1995), "p1", 5))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with measured(spark) as sum_metric:
            loaded_df = landing.run(jobs.stream_load_order_items, six_orders)
    assert_rows(loaded_df.groupBy("price").count(), [(9, 1000), (5, 995)])
    quarantine_df = open_layer(spark, landing.target, "live_order_items").read(
        ITEMS.quarantine_name
    )
    assert_rows(
        quarantine_df.select("order_item_id", "reason"), [(1000, "orphan:product_id")]
    )
    assert (
        sum_metric("shuffle records written", r"Exchange hash.*(product|seller)_id")
        < 100
    )


def test_missing_landing_directory_error_includes_path(landing, empty):
    with pytest.raises(FileNotFoundError, match="reviews_stg.parquet"):
        landing.run(jobs.stream_rolling_nps, empty)


def test_deduplication_keeps_first_valid_item(landing, six_orders):
    for product_id, price in [("unknown", 1), ("p2", 9), ("p1", 5)]:
        landing.add(ITEMS, ("o1", 1, product_id, "s1", None, price))
        loaded_df = landing.run(jobs.stream_load_order_items, six_orders)
    assert_rows(loaded_df.select("product_id", "price"), [("p2", 9)])


def test_cancellation_retracts_sale_and_stale_update_is_ignored(landing, six_orders):
    def process_update(update_id, changed_at, status):
        landing.add(
            ORDER_UPDATES, (update_id, changed_at, "o1", "c1", status, "2017-01-01")
        )
        return landing.run(jobs.stream_daily_sales, six_orders)

    assert_rows(
        process_update(1, "2017-01-06", "delivered"),
        [(at("2017-01-01").date(), 1, 2, 165.0)],
    )
    assert process_update(2, "2017-01-09", "canceled").isEmpty()
    assert process_update(3, "2017-01-07", "delivered").isEmpty()


def test_retraction_is_correct_after_order_items_change(landing, six_orders, tmp_path):
    def process_update(source, *update):
        landing.add(ORDER_UPDATES, (*update, "2017-01-01"))
        return landing.run(jobs.stream_daily_sales, source).select("orders", "gmv")

    process_update(six_orders, 1, "2017-01-06", "o1", "c1", "delivered")
    extra_item = ("o1", 9, "p1", "s1", None, 1000, 0)
    new_source = write_delivery(
        tmp_path / "later", {ITEMS: [*SIX_ORDERS[ITEMS], extra_item]}
    )
    assert_rows(
        process_update(new_source, 2, "2017-01-06", "o2", "c1", "delivered"),
        [(2, 1209.0)],
    )
    assert_rows(
        process_update(new_source, 3, "2017-01-09", "o1", "c1", "canceled"), [(1, 44.0)]
    )


def test_applies_only_newer_updates_and_uses_no_python_udfs(landing, six_orders):
    def make_update(update_id, purchased_at):
        return update_id, "2017-02-01", "o1", "c1", "delivered", purchased_at

    landing.add(
        ORDER_UPDATES, make_update(1, "2017-01-01"), make_update(2, "2017-01-02")
    )
    landing.run(jobs.stream_daily_sales, six_orders)
    landing.add(
        ORDER_UPDATES, make_update(2, "2017-01-02"), make_update(1, "2017-01-01")
    )
    landing.add(ORDER_UPDATES, make_update(10, None))
    with measured(landing.spark) as sum_metric:
        assert_rows(
            landing.run(jobs.stream_daily_sales, six_orders), [(None, 1, 2, 165.0)]
        )
    revisions_df = open_layer(landing.spark, landing.target, "live_daily_sales").read(
        "revisions"
    )
    assert_rows(revisions_df.select("update_id", "sign"), [(2, 1), (2, -1), (10, 1)])
    assert sum_metric("number of output rows", "Pandas|Python") == 0
    assert state_operators(landing, "live_daily_sales") == {"stateStoreSave"}


def state_operators(landing, layer):
    metadata_df = landing.spark.read.format("state-metadata").load(
        f"{landing.target}/{layer}/checkpoint"
    )
    return {row.operatorName for row in metadata_df.collect()}


def test_aggregation_keeps_min_order_row_with_nulls_last(landing, six_orders):
    for customer_id, purchased_at in [
        (None, "2017-01-01"),
        ("c2", None),
        ("c2", "2018-02-05"),
    ]:
        landing.add(ORDERS, ("o2", customer_id, "delivered", purchased_at))
    cohorts_df = landing.run(jobs.stream_customer_cohorts, six_orders)
    assert_rows(
        cohorts_df,
        [("u1", at("2018-02-01"), at("2018-02-05"), at("2018-02-05"), 1, 44.0)],
    )
    assert state_operators(landing, "live_customer_cohorts") == {"stateStoreSave"}


def test_order_without_updates_is_overdue_until_delivery_is_reported(landing, empty):
    def process_update(*update):
        landing.add(ORDER_UPDATES, update)
        return landing.run(jobs.stream_missed_promises, empty)

    null_times = (None, None, None)
    assert process_update(
        1, "2024-01-01", "o1", "c1", "shipped", *null_times, None, "2024-01-10"
    ).isEmpty()
    overdue_row = ("o1", "overdue", "shipped", at("2024-01-10"), 2.5)
    assert_rows(process_update(2, "2024-01-12 12:00", None), [overdue_row])
    on_time = ("2024-01-09", "2024-01-10")
    assert process_update(
        3, "2024-01-09", "o1", "c1", "delivered", *null_times, *on_time
    ).isEmpty()


def test_duplicate_that_sorts_first_reassigns_order_to_another_customer(
    landing, six_orders
):
    def process_order(*order):
        landing.add(ORDERS, order)
        cohorts_df = landing.run(jobs.stream_customer_cohorts, six_orders)
        return cohorts_df.select(
            "customer_unique_id", "cohort_month", "total_orders", "total_spent"
        )

    assert_rows(
        process_order("o2", "c3", "delivered", "2018-02-05"),
        [("u2", at("2018-02-01"), 1, 44.0)],
    )
    assert_rows(
        process_order("o2", "c2", "delivered", "2018-02-05"),
        [("u1", at("2018-02-01"), 1, 44.0)],
    )
    assert_rows(
        process_order("o1", "c1", "delivered", "2017-01-01"),
        [("u1", at("2017-01-01"), 2, 209.0)],
    )
    assert_rows(
        process_order("o1", "c1", "canceled", "2017-01-01"),
        [("u1", at("2018-02-01"), 1, 44.0)],
    )


def test_reviews_join_within_fourteen_days_of_delivery_inclusive(landing, empty):
    times = [
        "2024-01-01 11:59:59",
        "2024-01-01 12:00",
        "2024-01-29 12:00",
        "2024-01-29 12:00:01",
    ]
    landing.add(REVIEWS, *((time, "o1", 1, None, None, None, time) for time in times))
    late_delivery = (None, None, None, "2024-01-15 12:00", "2024-01-10")
    landing.add(ORDER_UPDATES)
    landing.add(
        ORDER_UPDATES, (1, "2024-01-15", "o1", "c1", "delivered", *late_delivery)
    )
    matched_df = landing.run(jobs.stream_late_delivery_reviews, empty)
    assert_rows(matched_df.select("hours_after_delivery"), [(-336.0,), (336.0,)])


def test_running_query_keeps_old_snapshots_for_retention_period(spark, landing, target):
    store = open_layer(spark, target, "nps")
    landing.add(REVIEWS)
    reviews_df = read_landing_stream(spark, landing.folder, REVIEWS, files_per_batch=1)
    streaming_query = reviews.maintain_rolling_nps(
        reviews_df, store, interval="100 milliseconds"
    )

    def process_review(review_number):
        landing.add(REVIEWS, make_review_row(review_number))
        streaming_query.processAllAvailable()
        return store.read(reviews.ROLLING_NPS).select("answers")

    try:
        snapshot_dfs = [process_review(count) for count in (1, 2, 3, 4)]
        for count, snapshot_df in enumerate(snapshot_dfs, 1):
            assert_rows(snapshot_df, [(count,)] * 4)
        with session_settings(spark, {RETENTION_SETTING: 0}):
            assert_rows(process_review(5), [(5,)] * 4)
    finally:
        streaming_query.stop()
    assert len(store.superseded()) == 1


def make_review_row(review_number):
    return f"r{review_number}", "o1", 5, None, None, None, "2024-01-01"


def test_tables_and_checkpoint_must_be_restored_together(landing, empty, tmp_path):
    def restore_and_run(name, tables_root, checkpoint_root=None):
        landing.target = str(tmp_path / name)
        shutil.copytree(
            tables_root, landing.target, ignore=shutil.ignore_patterns("checkpoint")
        )
        if checkpoint_root:
            subdir = "live_rolling_nps/checkpoint"
            shutil.copytree(f"{checkpoint_root}/{subdir}", f"{landing.target}/{subdir}")
        return landing.run(jobs.stream_rolling_nps, empty).select("answers")

    landing.add(REVIEWS, make_review_row(1))
    landing.run(jobs.stream_rolling_nps, empty)
    backup_dir = shutil.copytree(landing.target, tmp_path / "backup")
    current_dir = landing.target
    landing.add(REVIEWS, make_review_row(2))
    landing.add(REVIEWS, make_review_row(3))
    landing.run(jobs.stream_rolling_nps, empty)
    landing.add(REVIEWS, make_review_row(4))

    with pytest.raises(RuntimeError, match="another checkpoint"):
        restore_and_run("tables_alone", current_dir)
    with pytest.raises(StreamingQueryException, match="hold batch 0, but 3 is due"):
        restore_and_run("tables_behind", backup_dir, current_dir)
    with pytest.raises(StreamingQueryException, match="hold batch 2, but 1 is due"):
        restore_and_run("tables_ahead", current_dir, backup_dir)
    assert_rows(restore_and_run("both", backup_dir, backup_dir), [(4,)] * 4)


def make_rows_for_orders(table, order_numbers):
    late_delivery = ("delivered", "2024-01-01", None, None, "2024-01-15", "2024-01-10")
    row_factories = {
        ORDERS: lambda n, order_id: (order_id, "c1", *late_delivery),
        ORDER_UPDATES: lambda n, order_id: (
            n,
            "2024-01-15",
            order_id,
            "c1",
            *late_delivery,
        ),
        ITEMS: lambda n, order_id: (order_id, 1, "p1", "s1", None, 5),
        REVIEWS: lambda n, order_id: (
            f"r{n}",
            order_id,
            1,
            None,
            None,
            None,
            "2024-01-16",
        ),
    }
    # Use long IDs so that size on disk is dominated by row data rather than Parquet footers.
    return [
        row_factories[table](n, random.Random(n).randbytes(100).hex())
        for n in order_numbers
    ]


@pytest.mark.parametrize("job", GROWING_STATE_JOBS)
def test_batch_io_is_stable_as_history_grows_tenfold(
    spark, landing, job, tmp_path, monkeypatch
):
    monkeypatch.setattr("martwright.sources.store.MAX_PIECES", 4)
    static_rows = {
        ORDERS: make_rows_for_orders(ORDERS, range(2100)),
        CUSTOMERS: [("c1", "u1")],
    }
    static_rows |= {PRODUCTS: [("p1",)], SELLERS: [("s1",)]}
    source = write_delivery(tmp_path / "static", static_rows)

    def measure_batch_io(order_numbers):
        for table in INPUT_TABLES_BY_JOB.get(job, [ITEMS]):
            landing.add(table, *make_rows_for_orders(table, order_numbers))
        existing_files = set(Path(landing.target).glob("*/tables/**/*.parquet"))
        with measured(spark) as sum_metric:
            landing.run(job, source)
        new_files = (
            set(Path(landing.target).glob("*/tables/**/*.parquet")) - existing_files
        )
        rows_read = sum_metric("number of output rows", "FileScan.*/tables/")
        return rows_read, sum(pq.read_metadata(file).num_rows for file in new_files)

    # Each compared batch has ten new orders and five duplicates from the first batch.
    measure_batch_io(range(200))
    read_before, written_before = measure_batch_io([*range(5), *range(2000, 2010)])
    measure_batch_io(range(200, 2000))
    measure_batch_io(range(2010, 2020))
    read_after, written_after = measure_batch_io([*range(5), *range(2020, 2030)])
    # Allow extra I/O: the last batch also compacts the two small pieces of each table.
    assert 0 < written_before <= written_after <= written_before + 80
    assert read_after <= read_before + 120

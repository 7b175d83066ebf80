"""Tests for deduplication, the quarantine and strict load policies, and deletes."""

from martwright import Marketplace, open_layer
from martwright.operators.dedup import insert_if_absent, deduplicate
from martwright.plans import checks
from martwright.plans.load import (
    load_raw_layer,
    load_raw_layer_strict,
    table_row_counts,
)
from martwright.plans.tables import delete_with_references
from martwright.schema import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
)
from tests.deliveries import SIX_ORDERS, generate_messy_rows
from tests.support import assert_rows, parametrize_deliveries, write_delivery


def test_deduplicate_keeps_first_whole_row_ordered_nulls_last(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "B", None),
        ("k", "B", 9),
        (None, "a", 0),
    ]
    staged_df = spark.createDataFrame(rows, "key string, text string, number int")
    assert_rows(deduplicate(staged_df, ["key"], count_as="copies"), [("k", "B", 9, 4)])


def test_insert_if_absent_preserves_existing_rows(spark):
    existing_df = spark.createDataFrame([(1, 1, "old")], "a int, b int, note string")
    incoming_df = spark.createDataFrame(
        [(1, 1, "new"), (1, 2, "z"), (1, 2, "y")], existing_df.schema
    )
    assert_rows(
        insert_if_absent(incoming_df, ["a", "b"], existing_df),
        [(1, 1, "old"), (1, 2, "y")],
    )
    assert_rows(insert_if_absent(incoming_df, ["a", "b"]), [(1, 1, "new"), (1, 2, "y")])


def test_column_pruning_does_not_affect_deduplication(spark, messy):
    market = Marketplace.open(spark, messy)
    pruned_df = market.table(REVIEWS, "review_score")
    assert_rows(pruned_df, market.table(REVIEWS).select(*pruned_df.columns).collect())


@parametrize_deliveries("sample", "messy")
def test_loaded_tables_satisfy_all_constraints(spark, source, target):
    report = load_raw_layer(spark, source, target).collect()
    raw_path = f"{target}/raw"
    assert checks.check_primary_keys(spark, raw_path).isEmpty()
    assert checks.check_required_columns(spark, raw_path).isEmpty()
    assert checks.check_foreign_keys(spark, raw_path).isEmpty()
    assert checks.check_domains(spark, raw_path).isEmpty()

    assert_rows(
        table_row_counts(spark, raw_path),
        [(row.table_name, row.loaded_rows) for row in report],
    )
    snapshot = open_layer(spark, target, "raw").snapshot()
    for row in report:
        assert (
            snapshot.read(f"{row.table_name}_quarantine").count()
            == row.quarantined_rows
        )


def test_load_is_idempotent_and_independent_of_row_order(
    spark, messy, tmp_path, target
):
    load_raw_layer(spark, messy, target)
    first_snapshot = open_layer(spark, target, "raw").snapshot()
    reversed_rows = {
        table: rows[::-1] for table, rows in generate_messy_rows(seed=1).items()
    }
    load_raw_layer(spark, write_delivery(tmp_path / "backwards", reversed_rows), target)
    second_snapshot = open_layer(spark, target, "raw").snapshot()
    for name in first_snapshot.tables:
        assert_rows(second_snapshot.read(name), first_snapshot.read(name).collect())


def test_quarantine_cascades_to_child_rows_and_records_reasons(spark, tmp_path, target):
    customers = [("c1", None, None, None, "SPX"), *SIX_ORDERS[CUSTOMERS][1:]]
    source = write_delivery(tmp_path / "delivery", {**SIX_ORDERS, CUSTOMERS: customers})
    load_raw_layer(spark, source, target)

    def read_reasons(table):
        quarantine_df = open_layer(spark, target, "raw").read(table.quarantine_name)
        return quarantine_df.select(table.key[0], "reason")

    assert_rows(
        read_reasons(CUSTOMERS),
        [("c1", "null:customer_unique_id, too_long:customer_state")],
    )
    assert_rows(read_reasons(ORDERS), [("o1", "orphan:customer_id")])
    assert_rows(read_reasons(ITEMS), [("o1", "orphan:order_id")] * 2)


def test_strict_load_deduplicates_but_rejects_other_violations(spark, tmp_path, target):
    raw_layer = open_layer(spark, target, "raw")
    duplicated_data = {table: rows * 2 for table, rows in SIX_ORDERS.items()}
    report_df = load_raw_layer_strict(
        spark, write_delivery(tmp_path / "repeated", duplicated_data), target
    )
    assert [row.published for row in report_df.collect()] == [True] * len(RAW_TABLES)
    assert raw_layer.read(ORDERS.name).count() == 6
    assert_rows(
        raw_layer.read("product_categories"), [("cama", "bed"), ("jogos", None)]
    )

    version = raw_layer.snapshot().version
    invalid_data = {**SIX_ORDERS, REVIEWS: [("r9", "o9", 6)]}
    report_df = load_raw_layer_strict(
        spark, write_delivery(tmp_path / "faulty", invalid_data), target
    )
    assert_rows(
        report_df.filter("NOT passes"), [("order_reviews", 1, 0, 0, 1, 1, False, False)]
    )
    assert raw_layer.snapshot().version == version


def test_delete_applies_cascade_restrict_and_set_null(spark, tmp_path, target):
    keys_to_delete = [
        ("orders_stg", "o4"),
        ("orders_stg", "o4"),
        ("orders_stg", "o1"),
        ("orders_stg", None),
        ("customers_stg", "c4"),
        ("customers_stg", "c1"),
        ("products_stg", "p1"),
        ("categories_stg", "cama"),
        ("reviews_stg", "r1"),
    ]
    requests = [(index, *request) for index, request in enumerate(keys_to_delete)]
    source = write_delivery(
        tmp_path / "delivery", {**SIX_ORDERS, DELETE_REQUESTS: requests}
    )
    expected = [
        ("orders_stg", "o4", "deleted"),
        ("order_items_stg", "o4:1", "cascaded"),
        ("orders_stg", "o1", "refused"),
        ("customers_stg", "c4", "deleted"),
        ("customers_stg", "c1", "refused"),
        ("products_stg", "p1", "refused"),
        ("categories_stg", "cama", "deleted"),
        ("products_stg", "p1", "nulled"),
    ]
    for _ in range(2):
        assert_rows(delete_with_references(spark, source, target), expected)

    keyed_layer = open_layer(spark, target, "keyed")
    assert [
        keyed_layer.read(table.name).count() for table in (ORDERS, ITEMS, CUSTOMERS)
    ] == [5, 5, 5]
    categories_df = keyed_layer.read(PRODUCTS.name).select(
        "product_id", "product_category_name"
    )
    assert_rows(categories_df, [("p1", None), ("p2", "jogos"), ("p3", None)])
    assert checks.check_foreign_keys(spark, f"{target}/keyed").isEmpty()

"""Test incremental warehouse updates against a row-by-row reference implementation."""

from collections import Counter

import pytest

from martwright import open_layer
from martwright.operators.frames import table_row_counts
from martwright.plans import upkeep
from martwright.plans.changes import insert_absent_orders, upsert_orders
from martwright.plans.load import load_raw_layer
from martwright.plans.rebuild import build_marts
from martwright.plans.stage import stage_csv_files
from martwright.plans.tables import delete_with_references
from martwright.plans.upkeep import append_csv_delivery, apply_warehouse_changes
from martwright.schema import (
    CATEGORIES,
    CSV_RECORDS,
    DELETE_REQUESTS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    SELLERS,
)
from tests.deliveries import SIX_ORDERS, csv_record, generate_messy_rows
from tests.support import (
    assert_rows,
    parametrize_deliveries,
    query,
    run_sql,
    write_delivery,
)


def delivered(source, table):
    return run_sql(source, f"FROM {table.staging_name}")[1]


class ReferenceDatabase:
    """Dictionary-backed model of the nine raw tables that checks constraints on every insert."""

    def __init__(self, source):
        self.tables = {table: {} for table in RAW_TABLES}
        self.quarantine = {table: [] for table in RAW_TABLES}
        self.load({table: delivered(source, table) for table in RAW_TABLES})

    def load(self, staged):
        counts = Counter()
        categories = {row[0] for row in [*staged[CATEGORIES], *self.tables[CATEGORIES]]}
        added = [
            (name, None)
            for name in {row[1] for row in staged[PRODUCTS]} - categories - {None}
        ]
        counts[CATEGORIES, "added"] = len(added)
        for table in RAW_TABLES:
            counts[table, "staged"] = len(staged[table])
            rows = [*map(tuple, staged[table]), *(added if table == CATEGORIES else [])]
            seen_keys = set(self.tables[table])
            for row in sorted(
                rows, key=lambda row: [(value is None, value) for value in row]
            ):
                key = self.key(table, row)
                if key in seen_keys and not (table.key and None in key):
                    counts[table, "duplicate"] += 1
                else:
                    counts[
                        table, "loaded" if self.put(table, row) else "quarantined"
                    ] += 1
                seen_keys.add(key)
        return counts

    def put(self, table, row):
        values = dict(zip(table.columns, row))
        violations = [values[name] is None for name in (*table.key, *table.required)]
        for field, value in zip(table.fields, row):
            if value is not None:
                violations.append(field.max_length and len(value) > field.max_length)
                violations.append(
                    field.bounds and not field.bounds[0] <= value <= field.bounds[1]
                )
        for fk in table.foreign_keys:
            parent_key = values[fk.column]
            violations.append(
                parent_key is not None and (parent_key,) not in self.tables[fk.parent]
            )
        if any(violations):
            self.quarantine[table].append(row)
        else:
            self.tables[table][self.key(table, row)] = row
        return not any(violations)

    def key(self, table, row):
        return row[: len(table.key)] or row

    def export(self, output_dir, extra_tables=()):
        rows = {table: list(rows.values()) for table, rows in self.tables.items()}
        return write_delivery(output_dir, rows | dict(extra_tables))

    def check(self, spark, target):
        raw = open_layer(spark, target, "raw").snapshot()
        for table, rows in self.tables.items():
            assert_rows(raw.read(table.name), rows.values())

    def report(self, output_dir, counts, metric_names):
        mart_rows = query(self.export(output_dir), "build_marts")
        return [("analytics", *row, *[None] * 5) for row in mart_rows] + [
            (
                "raw",
                table.name,
                len(rows),
                None,
                *(counts[table, name] for name in metric_names),
            )
            for table, rows in self.tables.items()
        ]


@pytest.fixture(scope="module")
def messy_twice(tmp_path_factory):
    """A messy dataset that includes a second one as CSV records, one record per file."""
    new_rows = generate_messy_rows(seed=2, orders=400)
    records = [
        (t.staging_name, 2, csv_record(row)) for t in RAW_TABLES for row in new_rows[t]
    ]
    files = {
        CSV_RECORDS: [(n, f"{n}.csv", *record) for n, record in enumerate(records)]
    }
    return write_delivery(
        tmp_path_factory.mktemp("twice"), generate_messy_rows(seed=1) | files
    )


def table_sizes(spark, target):
    raw = open_layer(spark, target, "raw").snapshot()
    table_names = [
        name for name in raw.tables if "quarantine" in name or "rejected" in name
    ]
    return dict(
        table_row_counts({name: raw.read(name) for name in table_names}).collect()
    )


@parametrize_deliveries("sample", "messy_twice", "empty")
def test_csv_append_matches_reference_and_is_idempotent(
    spark, source, target, tmp_path
):
    stage_csv_files(spark, source, target)
    staging = open_layer(spark, target, "staging")
    reference = ReferenceDatabase(source)
    counts = reference.load(
        {t: staging.read(t.staging_name).collect() for t in RAW_TABLES}
    )
    metric_names = ["staged", "duplicate", "added", "quarantined", "loaded"]
    expected = reference.report(tmp_path / "expected", counts, metric_names)
    assert_rows(append_csv_delivery(spark, source, target), expected)

    sizes_before = table_sizes(spark, target)
    rerun_rows = append_csv_delivery(spark, source, target).collect()
    assert_rows([row[:4] for row in rerun_rows], [row[:4] for row in expected])
    reference.check(spark, target)
    assert table_sizes(spark, target) == sizes_before


@parametrize_deliveries("sample", "messy", "empty")
def test_changes_preserve_all_constraints(spark, source, target, tmp_path):
    reference = ReferenceDatabase(source)
    counts = Counter()
    for after_image in query(source, "latest_images"):
        before_image = reference.tables[ORDERS].get(after_image[:1])
        if not reference.put(ORDERS, after_image):
            counts[ORDERS, "quarantined"] += 1
        elif before_image != after_image:
            counts[ORDERS, "updated" if before_image else "inserted"] += 1
    for table in (ITEMS, PAYMENTS, REVIEWS):
        quarantined_rows, reference.quarantine[table] = reference.quarantine[table], []
        counts[table, "inserted"] = sum(
            reference.put(table, row) for row in quarantined_rows
        )
    requests = {DELETE_REQUESTS: delivered(source, DELETE_REQUESTS)}
    outcomes = set(
        query(reference.export(tmp_path / "merged", requests), "delete_with_references")
    )
    for table, rows in reference.tables.items():
        for key in list(rows):
            row_id = table.staging_name, ":".join(map(str, key))
            counts[table, "refused"] += (*row_id, "refused") in outcomes
            if (*row_id, "nulled") in outcomes:
                rows[key] = (*key, None, *rows[key][2:])
                counts[table, "updated"] += 1
            if {(*row_id, "deleted"), (*row_id, "cascaded")} & outcomes:
                del rows[key]
                counts[table, "deleted"] += 1
    metric_names = ["inserted", "updated", "quarantined", "deleted", "refused"]
    expected = reference.report(tmp_path / "expected", counts, metric_names)
    assert_rows(apply_warehouse_changes(spark, source, target), expected)
    raw = open_layer(spark, target, "raw")
    assert_rows(
        raw.read(ITEMS.quarantine_name).drop("reason"), reference.quarantine[ITEMS]
    )

    sizes_before = table_sizes(spark, target)
    apply_warehouse_changes(spark, source, target)
    reference.check(spark, target)
    assert table_sizes(spark, target) == sizes_before


def test_csv_append_recovers_after_failure(
    spark, six_orders, target, tmp_path, monkeypatch
):
    load_raw_layer(spark, six_orders, target)
    old_totals = dict(
        build_marts(spark, target, target, fanout=False).drop("row_count").collect()
    )
    (tmp_path / "more").mkdir()
    # Synthetic files; the second is deliberately malformed.
    header = "a,b,c,d,e,f,g\n"
    duplicate = "o1,1,p1,s1,,5,5"
    new = "o1,7,p1,s1,,1.005,0"
    orphan = "o9,1,p1,s1,,1,1"
    (tmp_path / "more" / "one").write_text(f"{header}{duplicate}\n{new}\n{orphan}")
    (tmp_path / "more" / "two").write_text(
        f"{header}o1,8,p1,s1,,1,1\no1,nine,p1,s1,,1,1"
    )
    files = {"order_items": str(tmp_path / "more")}
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(upkeep, "rebuild_marts", None)
        append_csv_delivery(spark, target, target, files=files)

    report_df = append_csv_delivery(spark, target, target, files=files)
    new_totals = dict(report_df.select("table_name", "control_total").collect())
    assert new_totals["daily_metrics"] == pytest.approx(
        old_totals["daily_metrics"] + 1.01
    )
    raw = open_layer(spark, target, "raw")
    assert_rows(
        raw.read(ITEMS.quarantine_name).select("reason"), [("orphan:order_id",)]
    )
    (rejected,) = raw.read("rejected_records").collect()
    assert (rejected.file_name[-4:], *rejected[2:4]) == (
        "/two",
        3,
        "wrong_type:order_item_id",
    )


@pytest.mark.parametrize("layer", ["keyed", "raw"])
def test_deletes_accumulate_across_runs(spark, target, tmp_path, layer):
    source = write_delivery(tmp_path / "source", {SELLERS: [("s1",), ("s2",), ("s3",)]})
    if layer == "raw":
        load_raw_layer(spark, source, target)
        source = target
    for seller_id in ("s1", "s2"):
        request = 1, "sellers_stg", seller_id
        changes_path = write_delivery(
            tmp_path / seller_id, {DELETE_REQUESTS: [request]}
        )
        outcomes_df = delete_with_references(
            spark, source, target, changes=changes_path
        )
        assert ("sellers_stg", seller_id, "deleted") in outcomes_df.collect()
    assert_rows(
        open_layer(spark, target, layer).read("sellers").select("seller_id"), [("s3",)]
    )


def test_marts_reflect_inserted_and_upserted_orders(spark, target, tmp_path):
    def apply_updates(job, *updates):
        changes_path = write_delivery(
            tmp_path / str(updates[0][0]), {ORDER_UPDATES: updates}
        )
        return {
            row[0]: row[-1]
            for row in job(spark, target, changes=changes_path).collect()
        }

    items_with_orphan = {
        ITEMS: [*SIX_ORDERS[ITEMS], ("o7", 1, "p1", "s1", None, 70, 0)]
    }
    source = write_delivery(tmp_path / "source", SIX_ORDERS | items_with_orphan)
    load_raw_layer(spark, source, target)
    incoming_orders = (1, "2019-01-01", "o7", "c1", "shipped"), (
        2,
        "2019-01-01",
        "o1",
        "c1",
    )
    origins = apply_updates(insert_absent_orders, *incoming_orders)
    assert (origins["o7"], origins["o1"]) == ("inserted", "existing")
    cancellation = (3, "2019-01-05", "o1", "c1", "canceled")
    actions = apply_updates(
        upsert_orders, cancellation, (4, "2019-01-05", "o2", "nobody", "canceled")
    )
    assert (actions["o1"], actions["o2"]) == ("updated", "quarantined")
    assert (
        apply_updates(upsert_orders, (5, "2019-01-03", "o1", "c1", "delivered"))["o1"]
        == "unchanged"
    )

    build_marts(spark, target, target)
    orders = open_layer(spark, target, "analytics").read("orders_enriched").collect()
    orders_by_id = {row.order_id: (row.order_status, row.order_value) for row in orders}
    assert (orders_by_id["o1"][0], orders_by_id["o2"][0]) == ("canceled", "delivered")
    assert orders_by_id["o7"] == ("shipped", 70)
    load_raw_layer(spark, source, target)
    assert apply_updates(upsert_orders, cancellation)["o1"] == "updated"

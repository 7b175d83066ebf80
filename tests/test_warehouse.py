"""End-to-end tests from CSV exports to marts, reports and dashboards."""

from pathlib import Path

import pytest

from martwright import open_layer
from martwright.catalog import all_jobs
from martwright.marts import rfm
from martwright.operators.frames import decimals_as_doubles
from martwright.plans.load import load_raw_layer
from martwright.plans.publish import dashboard_datasets, publish_reports
from martwright.plans.rebuild import CONTROL_COLUMNS, build_marts, full_refresh
from martwright.schema import RAW_TABLES
from martwright.sources.csv_files import write_csv
from martwright.sources.staging import read_staged, staged_path
from tests.support import (
    assert_rows,
    at,
    executed_plan,
    parametrize_deliveries,
    query,
    write_delivery,
)

JOBS = all_jobs()


def export(spark, source, output_dir):
    for table in RAW_TABLES:
        write_csv(
            read_staged(spark, source, table), staged_path(output_dir, table, "csv")
        )
    return str(output_dir)


@parametrize_deliveries("sample", "messy", "empty")
def test_full_refresh_builds_marts_from_loaded_rows_only(
    spark, source, tmp_path, target
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    report_df = full_refresh(spark, export(spark, source, tmp_path / "csv"), target)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before

    raw, marts = (
        open_layer(spark, target, layer).snapshot() for layer in ("raw", "analytics")
    )
    loaded_path = write_delivery(
        tmp_path / "loaded",
        {table: raw.read(table.name).collect() for table in RAW_TABLES},
    )
    for name in CONTROL_COLUMNS:
        assert_rows(decimals_as_doubles(marts.read(name)), query(loaded_path, name))
    assert_rows(
        report_df,
        query(
            source,
            "load_raw_layer",
            "SELECT 'raw', table_name, loaded_rows, NULL FROM t",
        )
        + query(
            loaded_path,
            "build_marts",
            """SELECT 'analytics', mart, row_count, if(mart LIKE '%ly_metrics', control_total, NULL)
               FROM t""",
        ),
    )


def test_full_refresh_accepts_per_table_paths(spark, six_orders, tmp_path, target):
    csv_dir = export(spark, six_orders, tmp_path / "csv")
    (tmp_path / "any name.txt").write_text("a,b,c,d\ns1,,,\ns2,,,\ns3,,,\n")
    files = {
        table.staging_name: staged_path(csv_dir, table, "csv") for table in RAW_TABLES
    }
    files["sellers"] = str(tmp_path / "any name.txt")
    report_df = full_refresh(spark, str(tmp_path / "unused"), target, files=files)
    row_counts = dict(report_df.select("table_name", "row_count").collect())
    assert (row_counts["sellers"], row_counts["orders_enriched"]) == (3, 6)
    with pytest.raises(ValueError, match="no table named vendors"):
        full_refresh(spark, csv_dir, target, files={"vendors": csv_dir})


def test_reports_respect_amounts_mode_when_marts_have_no_fanout(spark, messy, target):
    load_raw_layer(spark, messy, target)
    build_marts(spark, target, target, fanout=False)
    marts, reports = (
        open_layer(spark, target, layer) for layer in ("analytics", "reports")
    )
    publish_reports(spark, target, target, amounts="true")
    kpis_without_fanout = reports.read("delivery_kpis").collect()
    publish_reports(spark, target, target)
    for name in reports.snapshot().tables:
        assert_rows(
            decimals_as_doubles(reports.read(name)), JOBS[name](spark, target).collect()
        )
    assert reports.read("delivery_kpis").collect() != kpis_without_fanout
    assert marts.snapshot().version == 1


# Deliberately corrupt files.
@pytest.mark.parametrize(
    ("table", "text", "complaint"),
    [
        (
            "payments_stg",
            "a,b,c,d,e\no1,3,card,1,a lot\n",
            "line 2: wrong_type:payment_value",
        ),
        (
            "categories_stg",
            'a,b\nk1,"open\nk2,swallowed\n',
            "more.csv, line 2: stray_or_unclosed",
        ),
    ],
    ids=["wrong type", "unclosed quote"],
)
def test_malformed_record_aborts_refresh_without_committing(
    spark, six_orders, tmp_path, target, table, text, complaint
):
    csv_dir = export(spark, six_orders, tmp_path / "csv")
    Path(csv_dir, f"{table}.csv", "more.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        full_refresh(spark, csv_dir, target)
    assert open_layer(spark, target, "raw").snapshot().tables == []


def test_full_refresh_retry_after_failure_gives_same_result(
    spark, six_orders, tmp_path, target, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    csv_dir = export(spark, six_orders, tmp_path / "csv")
    first_report = full_refresh(spark, csv_dir, target).collect()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(rfm, "rfm_segments", raise_interrupted)
        full_refresh(spark, csv_dir, target)
    assert open_layer(spark, target, "analytics").snapshot().version == 1
    assert_rows(full_refresh(spark, csv_dir, target), first_report)


def test_rebuild_overwrites_all_previous_rows(spark, six_orders, empty, target):
    build_marts(spark, six_orders, target)
    assert_rows(
        build_marts(spark, empty, target), [(name, 0, None) for name in CONTROL_COLUMNS]
    )


@pytest.mark.parametrize("fanout", [True, False])
def test_warehouse_results_match_source_queries(spark, six_orders, target, fanout):
    load_raw_layer(spark, six_orders, target)
    build_marts(spark, target, target, fanout=fanout)
    assert "Join" not in executed_plan(JOBS["repeat_rate"](spark, target))
    for name in (
        "top_states",
        "cohort_lifetime_value",
        "winback_offers",
        "product_abc_classes",
        "seller_scorecard",
        "payment_mix",
        "gmv_inflation_audit",
    ):
        assert_rows(JOBS[name](spark, target), query(six_orders, name))


def test_marts_built_from_different_data_are_ignored(spark, six_orders, empty, target):
    def get_customer_count():
        return JOBS["repeat_rate"](spark, target).first().customers

    load_raw_layer(spark, empty, target)
    build_marts(spark, target, target)
    JOBS["orders_enriched"](spark, six_orders, target)
    assert get_customer_count() == 0
    build_marts(spark, target, target)
    load_raw_layer(spark, six_orders, target)
    assert get_customer_count() == 4


def test_publishing_reads_current_marts_without_rebuilding_them(
    spark, six_orders, target
):
    load_raw_layer(spark, six_orders, target)
    for _ in range(2):
        assert_rows(
            publish_reports(spark, target, target), query(six_orders, "publish_reports")
        )
    assert open_layer(spark, target, "analytics").snapshot().version == 1


def test_stored_reports_match_reference_queries(spark, messy, target):
    publish_reports(spark, messy, target)
    reports = open_layer(spark, target, "reports").snapshot()
    assert len(reports.tables) == 10
    for name in reports.tables:
        assert_rows(decimals_as_doubles(reports.read(name)), query(messy, name))


@parametrize_deliveries("sample", "messy", "empty")
def test_dashboard_summary_matches_stored_datasets(spark, source, target):
    summary = dashboard_datasets(spark, source, target).collect()
    dashboards = open_layer(spark, target, "dashboards").snapshot()
    assert {row.dashboard for row in summary} == {
        "executive",
        "customer",
        "product_and_operations",
    }
    assert_rows(
        [(row.dataset, row.row_count) for row in summary],
        [(name, dashboards.read(name).count()) for name in dashboards.tables],
    )


def test_dashboard_metrics_match_hand_calculated_values(spark, six_orders, target):
    dashboard_datasets(spark, six_orders, target)
    dashboards = open_layer(spark, target, "dashboards")
    assert_rows(dashboards.read("key_figures"), [(5, 4, 792, 198.0, 3.25, 60.0, 5.75)])
    # The two months are not consecutive, so month-over-month growth is null for both.
    assert_rows(
        dashboards.read("monthly_overview").select(
            "month", "completion_rate", "nps", "gmv_growth_pct"
        ),
        [(at("2017-01-01"), 75, 0, None), (at("2018-02-01"), 100, 50, None)],
    )
    revenue_share_df = dashboards.read("category_overview").select(
        "category", "revenue_pct"
    )
    assert_rows(
        revenue_share_df, [("bed", 100 * 200 / 270), ("Unknown", 100 * 70 / 270)]
    )
    assert dashboards.read("rfm_grid").count() == 4

"""Tests for the CLI and the job catalog."""

from pathlib import Path

import pytest

from martwright import open_layer
from martwright.catalog import all_jobs
from martwright.cli import main


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in all_jobs():
        assert f"  {name} " in stdout
        assert f"`{name}`" in readme


def test_run_prints_report(spark, six_orders, capsys):
    main(["run", "repeat_rate", six_orders])
    assert "|25.0" in capsys.readouterr().out


def test_run_applies_option_target_and_output_flags(
    spark, six_orders, tmp_path, target
):
    output = str(tmp_path / "result")
    arguments = ["--target", target, "--output", output, "--option", "fanout=false"]
    main(["run", "build_marts", six_orders, *arguments])
    assert (
        spark.read.parquet(output)
        .filter("mart = 'daily_metrics'")
        .first()
        .control_total
        == 297
    )
    assert len(open_layer(spark, target, "analytics").snapshot().tables) == 12


def test_run_preserves_string_options_and_collects_file_arguments(spark, monkeypatch):
    def stub_job(spark, source, *, amounts="reported", files=None):
        received.update(files, amounts=amounts)
        return spark.range(0)

    received = {}
    monkeypatch.setattr("martwright.cli.all_jobs", lambda _: {"job": stub_job})
    main(
        [
            "run",
            "job",
            "x",
            "--option",
            "amounts=true",
            "--file",
            "orders=/in/Sales.csv",
        ]
    )
    assert received == {"amounts": "true", "orders": "/in/Sales.csv"}


def test_sql_command_queries_warehouse_tables(spark, six_orders, target, capsys):
    main(["run", "load_raw_layer", six_orders, "--target", target])
    main(["run", "monthly_metrics", f"{target}/raw", "--target", target])
    statement = "SELECT (SELECT count(*) FROM raw.orders), sum(gmv) FROM analytics.monthly_metrics"
    capsys.readouterr()
    main(["sql", target, statement])
    assert "|6|792.00|" in capsys.readouterr().out.replace(" ", "")


def test_superseded_snapshots_are_listed_but_not_deleted(
    spark, six_orders, target, capsys
):
    main(["run", "products_enriched", six_orders, "--target", target])
    (old_path,) = (
        open_layer(spark, target, "analytics").snapshot().paths("products_enriched")
    )
    main(["run", "products_enriched", six_orders, "--target", target])
    capsys.readouterr()
    main(["superseded", target])
    assert capsys.readouterr().out.splitlines() == [old_path]
    assert Path(old_path).exists()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "x"], "no job named"),
        (["repeat_rate", "x", "--target", "y"], "'target'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err

"""Tests for the CLI, from the initial load through warehouse maintenance."""

import uuid

import pytest

from tallystar.cli import main
from tallystar.queries import QUERIES
from tallystar.sources import TableStore
from tests.support.comparison import collect_rows
from tests.support.example import EXAMPLE_TABLES
from tests.support.tables import make_change, make_header, write_source


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_load_backfill_merge_report_and_audit(spark, run, tmp_path):
    late_header = make_change(1, "2024-09-01", "I", make_header(999))
    source = write_source(
        tmp_path / "source", **EXAMPLE_TABLES, order_updates=[late_header]
    )
    warehouse = tmp_path / "warehouse"
    output = tmp_path / "report"

    assert "TOTAL" in run("refresh", source, warehouse, "--strict")
    run("backfill", source, warehouse, "--first-month", "2024-02")
    run("merge", source, warehouse)
    assert "410.01 €" in run("report", warehouse, output, "--time-axis", "order")
    assert TableStore(spark, output).read("yearly_revenue").count() == 2
    assert "orphan_revenue" in run("audit", warehouse, "--orphans")
    assert "Fact_Ventes/00000001" in run("retired", warehouse, "--keep", 1)


def test_strict_refresh_exits_with_error_on_invalid_rows(
    spark, awkward, tmp_path, capsys
):
    assert main(["refresh", awkward, str(tmp_path), "--strict"]) == 1
    assert "bad rows in" in capsys.readouterr().err


def test_reads_database_connection_from_config_file(run, example, tmp_path):
    config_path = tmp_path / "warehouse.toml"
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    config_path.write_text(f'url = "{url}"\nconnections = 2')
    run("refresh", example, config_path, "--tables", "Dim_Transporteur")
    assert "Dim_Transporteur|false   |true     |2" in run("audit", config_path)


def test_lists_queries_and_runs_one_as_of_given_time(spark, run, example, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    run(
        "run",
        "open_order_aging",
        example,
        "--time",
        "2024-01-25",
        "--output",
        tmp_path / "aging",
    )
    aging_df = spark.read.parquet(str(tmp_path / "aging"))
    assert collect_rows(aging_df, "OrderID", "days_overdue") == [(102, 5)]


def test_cutoff_option_applies_only_to_models(spark, run, example, tmp_path):
    def count_scored_orders(output_name, *options):
        run(
            "run",
            "late_shipment_prediction",
            example,
            "--output",
            tmp_path / output_name,
            *options,
        )
        return spark.read.parquet(str(tmp_path / output_name)).count()

    assert (
        count_scored_orders("usual")
        > count_scored_orders("later", "--cutoff", "2024-02-01")
        > 0
    )
    assert main(["run", "sales_kpis", example, "--cutoff", "2024-02-01"]) == 1

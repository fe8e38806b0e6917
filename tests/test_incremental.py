"""Tests for incremental updates to stored tables across multiple runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME, MERGE_TIME
from tallystar.errors import MissingTableError
from tallystar.incremental import customer_summary, customers
from tallystar.incremental.fact import reload_months
from tallystar.sources import open_source
from tallystar.warehouse.star import FACT_SALES
from tests.support.comparison import assert_matches_definition, collect_rows
from tests.support.tables import make_change, make_header, make_line, write_source


@pytest.fixture
def log(spark, tmp_path_factory):
    """Return a factory that builds a change log from (operation, row) pairs.

    Change IDs start at `first_id` and also set the day of each change's timestamp.
    """

    def make_change_log(table_name, *entries, first_id=1):
        rows = [
            make_change(change_id, datetime(2024, 9, change_id), operation, row)
            for change_id, (operation, row) in enumerate(entries, first_id)
        ]
        source_dir = write_source(tmp_path_factory.mktemp("log"), **{table_name: rows})
        return open_source(spark, source_dir)[table_name]

    return make_change_log


def split_into_out_of_order_batches(changes_df):
    """Split a change log into two overlapping batches, so newer changes often arrive first."""
    bucket = F.pmod(F.hash("ChangeID"), F.lit(5))
    return changes_df.where(bucket <= 2), changes_df.where(bucket >= 2)


def get_sale_keys(store):
    sales = collect_rows(store.read("Fact_Ventes"), "OrderID", "ProductID", "VenteID")
    return {
        (order_id, product_id): sale_key for order_id, product_id, sale_key in sales
    }


def get_customer_dimension_rows(store):
    dimension_df = store.read("Dim_Client")
    return sorted(
        collect_rows(dimension_df, "ClientID", "CustomerID", "CompanyName", "Actif")
    )


def test_merge_before_initial_load_raises(store, log):
    changes_df = log("customer_updates", ("D", {"CustomerID": "C1"}))
    with pytest.raises(MissingTableError, match="Dim_Client"):
        customers.merge_customer_changes(store, changes_df, MERGE_TIME)


def test_summary_refresh_handles_out_of_order_and_replayed_changes(
    spark, awkward, store
):
    tables = open_source(spark, awkward)
    customer_summary.build_customer_summary(store, tables)
    for batch_df in (
        *split_into_out_of_order_batches(tables.order_updates),
        tables.order_updates,
    ):
        customer_summary.refresh_customer_summary(store, tables.order_details, batch_df)
    summary_df = store.read(customer_summary.CUSTOMER_SUMMARY_TABLE)
    assert_matches_definition(summary_df, "summary_incremental_refresh", awkward)


def test_reload_stores_order_exactly_once_after_date_change(spark, store, tmp_path):
    def make_source(name, *dates):
        freights = (10, 10, None, None, 10)
        headers = [
            make_header(n, OrderDate=day, Freight=freights[n])
            for n, day in enumerate(dates)
        ]
        lines = [make_line(order_id, 1) for order_id in range(5)]
        source_dir = write_source(
            tmp_path / name, order_headers=headers, order_details=lines
        )
        return open_source(spark, source_dir)

    may, june = "2024-05-30", "2024-06-02"
    reload_months(store, make_source("old", may, june, may, june, may), EXTRACT_TIME)
    may_files = store.snapshot().read("Fact_Ventes", partitions=[202405]).inputFiles()
    updated_source = make_source("new", june, may, june, may, may)
    for _ in range(2):
        reload_months(store, updated_source, MERGE_TIME, 202406)
        sales_df = store.read("Fact_Ventes")
        assert sorted(
            collect_rows(sales_df, "OrderID", "TempsID", "DateChargement")
        ) == [
            (0, 20240602, MERGE_TIME),
            (1, 20240530, MERGE_TIME),
            (4, 20240530, EXTRACT_TIME),
        ]
        quarantined = collect_rows(
            store.read(FACT_SALES.quarantine_name), "OrderID", "OrderDate"
        )
        assert sorted(quarantined) == [
            (2, datetime(2024, 6, 2)),
            (3, datetime(2024, 5, 30)),
        ]
        assert set(may_files) <= set(sales_df.inputFiles())

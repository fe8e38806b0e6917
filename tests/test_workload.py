"""Tests that shuffle volume and per-task group counts stay bounded relative to input size."""

import random
from datetime import datetime
from functools import partial

import pytest

from tallystar import models
from tallystar.clock import EXTRACT_TIME
from tallystar.incremental.fact import reload_months
from tallystar.plans import report
from tallystar.plans.products import supplier_scorecard
from tallystar.plans.revenue.cube import sales_cube
from tallystar.plans.revenue.trends import monthly_revenue_growth
from tallystar.quality import source_column_profile
from tallystar.sources import open_source
from tests.support.tables import make_header, make_line, write_source
from tests.support.workload import workload_of

ORDERS, LINES = 4_000, 20_000


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a synthetic source with five lines per order and few repeat customer-product pairs."""
    rng = random.Random(5)
    customers = [
        {"CustomerID": f"C{n}", "CompanyName": f"Firm {n}"} for n in range(100)
    ]
    products = [
        {"ProductID": n, "ProductName": f"P{n}", "SupplierID": n % 90, "UnitPrice": 1}
        for n in range(3_000)
    ]
    headers = [
        make_header(
            n,
            CustomerID=f"C{rng.randrange(100)}",
            OrderDate=datetime(2023, n % 12 + 1, 1),
        )
        for n in range(ORDERS)
    ]
    lines = [
        make_line(n, product_id, UnitPrice=rng.randrange(10**9))
        for n in range(ORDERS)
        for product_id in rng.sample(range(len(products)), LINES // ORDERS)
    ]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        customers=customers,
        products=products,
        order_headers=headers,
        order_details=lines,
    )


@pytest.fixture
def measured(spark, tmp_path):
    return partial(workload_of, spark, tmp_path)


@pytest.fixture
def most_groups(spark, shop, measured, monkeypatch):
    """Return a function that runs a query and reports its maximum group count per task.

    ROWS_PER_TASK is lowered to simulate an input large enough for 40 tasks.
    """
    monkeypatch.setattr(
        "tallystar.operators.frames.ROWS_PER_TASK", LINES // 40, raising=False
    )
    return lambda query: measured(lambda: query(spark, shop).collect()).most_groups


def test_recommendations_do_not_explode_candidates_per_purchase(
    spark, shop, measured, spread
):
    metrics = measured(lambda: models.product_recommendations(spark, shop).collect())
    assert metrics.shuffled_rows < 25 * LINES


def test_sales_cube_bounds_groups_per_task(most_groups):
    assert most_groups(sales_cube) < ORDERS / 4


def test_sales_report_bounds_groups_per_task(most_groups):
    assert most_groups(report.sales_report) < LINES / 4


def test_column_profile_bounds_groups_per_task(most_groups):
    assert most_groups(source_column_profile) < LINES / 4


def test_monthly_revenue_growth_bounds_groups_per_task(most_groups):
    assert most_groups(monthly_revenue_growth) < LINES / 10


def test_supplier_scorecard_bounds_groups_per_task(most_groups):
    assert most_groups(supplier_scorecard) < LINES / 4


def test_reloading_one_month_does_not_shuffle_other_months(
    spark, shop, store, measured, spread
):
    tables = open_source(spark, shop)
    reload_months(store, tables, EXTRACT_TIME)
    metrics = measured(lambda: reload_months(store, tables, EXTRACT_TIME, 202312))
    assert metrics.shuffled_rows < LINES / 2
    assert store.read("Fact_Ventes").count() == LINES

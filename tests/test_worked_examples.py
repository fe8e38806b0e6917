"""Query tests with hand-computed expected results, covering boundary values, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallystar.queries import QUERIES
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import (
    make_change,
    make_header,
    make_line,
    table,
    write_source,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: collect_rows(
        QUERIES[query_name](spark, write_source(tmp_path, **tables))
    )


def make_customer(customer_id, company_name=None, country=None, **extra_columns):
    return {
        "CustomerID": customer_id,
        "CompanyName": company_name,
        "Country": country,
        **extra_columns,
    }


def test_customer_history(answer):
    change_log = [
        make_change(6, "2024-05-01", "I", make_customer("A", "New", "Spain")),
        make_change(1, "2024-01-01", "I", make_customer("A", "Old")),
        make_change(1, "2024-01-01", "I", make_customer("A", "Old")),
        make_change(
            2, "2024-02-01", "U", make_customer("A", "Old", Phone="not tracked")
        ),
        make_change(4, "2024-03-01", "U", make_customer("A", "New", "Spain")),
        make_change(3, "2024-03-01", "U", make_customer("A", "Overruled")),
        make_change(5, "2024-04-01", "D", make_customer("A")),
        make_change(7, "2024-01-01", "D", make_customer("GONE")),
    ]
    customers = [
        make_customer("A", "Ignored"),
        make_customer("B", "Steady", "Peru"),
        make_customer("GONE", "Gone"),
    ]
    january, _, march, april, may = (datetime(2024, month, 1) for month in range(1, 6))
    assert_same_rows(
        answer(
            "dim_customer_history", customers=customers, customer_updates=change_log
        ),
        [
            ("A", 1, "Old", None, None, january, march, False),
            ("A", 2, "New", None, "Spain", march, april, False),
            ("A", 3, "New", None, "Spain", may, None, True),
            ("B", 1, "Steady", None, "Peru", None, None, True),
        ],
    )


def test_revenue_by_country_as_of_order_date(answer):
    change_log = [
        make_change(2, "2024-02-01", "U", make_customer("C1", country="Spain")),
        make_change(2, "2024-02-01", "U", make_customer("C1", country="Spain")),
        make_change(1, "2024-02-01", "U", make_customer("C1", country="Overruled")),
        make_change(3, "2024-03-01", "D", make_customer("C1")),
        make_change(4, "2024-04-01", "I", make_customer("C1", country=None)),
    ]
    order_dates = ["2024-01-31 23:59:59", "2024-02-01", "2024-03-15", "2024-04-01"]
    actual = answer(
        "revenue_by_country_as_of",
        customers=[make_customer("C1", country="France")],
        customer_updates=change_log,
        order_headers=[
            make_header(order_id, OrderDate=order_date)
            for order_id, order_date in enumerate(order_dates)
        ],
        order_details=[
            make_line(order_id, 1, Quantity=2**order_id) for order_id in range(4)
        ],
    )
    expected = [
        (2024, "France", 10, 1, 0),
        (2024, "Spain", 60, 2, 60),
        (2024, None, 80, 1, 80),
    ]
    assert_same_rows(actual, expected)


def test_price_volume_bridge(answer):
    # Product 1 goes from 3 units (revenue 10) to 5 units (revenue 20), so the volume effect is
    # 2 * 10/3 and the price effect is 20 - 5 * 10/3.
    # Product 2 is discontinued (-10), 3 is new (+30) and 4 has only a return in 2023 (-10 - 10).
    lines = [
        make_line(2022, 1, UnitPrice=4),
        make_line(2022, 1, UnitPrice=3, Quantity=2),
        make_line(2022, 2),
        make_line(2022, 4),
        make_line(2023, 1, UnitPrice=4, Quantity=5),
        make_line(2023, 3, Quantity=4, Discount=0.25),
        make_line(2023, 4, Quantity=-1),
        make_line(2025, 1),
    ]
    actual = answer(
        "price_volume_bridge",
        categories=table("CategoryID CategoryName", (1, "Tea")),
        products=table("ProductID CategoryID", (1, 1), (2, 1), (3, 1), (4, 1)),
        order_headers=[
            make_header(year, OrderDate=f"{year}-12-31") for year in (2022, 2023, 2025)
        ],
        order_details=lines,
    )
    expected = [
        ("Tea", 2022, 30, 0, 0, 0, 30),
        ("Tea", 2023, 40, 30, Decimal("6.6667"), Decimal("3.3333"), 0),
        ("Tea", 2025, 10, 0, 0, 0, 10),
    ]
    assert_same_rows(actual, expected)


def test_sales_cube_distinguishes_null_country_from_subtotal(answer):
    actual = answer(
        "sales_cube",
        customers=[make_customer("C1", country="Peru"), make_customer("C2")],
        categories=table("CategoryID CategoryName", (1, "Tea"), (2, "Jam")),
        products=table("ProductID CategoryID", (1, 1), (2, 2)),
        order_headers=[make_header(1), make_header(2), make_header(3, CustomerID="C2")],
        order_details=[
            make_line(1, 1),
            make_line(1, 2, Quantity=2),
            make_line(2, 1),
            make_line(3, 1, Quantity=4),
        ],
    )
    yearly_rows = [
        (0, "Peru", "Tea", 20, 2, 2, 1),
        (0, "Peru", "Jam", 20, 2, 1, 1),
        (0, None, "Tea", 40, 4, 1, 1),
        (1, "Peru", None, 40, 4, 2, 1),
        (1, None, None, 40, 4, 1, 1),
        (2, None, "Tea", 60, 6, 3, 2),
        (2, None, "Jam", 20, 2, 1, 1),
        (3, None, None, 80, 8, 3, 2),
    ]
    expected = [(grouping_id, 2024, *rest) for grouping_id, *rest in yearly_rows]
    expected += [(grouping_id + 4, None, *rest) for grouping_id, *rest in yearly_rows]
    assert_same_rows(actual, expected)


def test_tied_customers_get_same_rfm_score(answer):
    orders = [
        ("A", "2024-08-16", 1),
        ("A", "2024-01-01", 1),
        ("B", "2024-08-14 23:59", 2),
        ("C", "2024-08-14 00:01", 5),
        ("D", "2024-07-15", -1),
    ]
    actual = answer(
        "customer_rfm_scores",
        customers=[make_customer(customer_id) for customer_id in "ABCDE"],
        order_headers=[
            make_header(n, CustomerID=c, OrderDate=t)
            for n, (c, t, _) in enumerate(orders)
        ],
        order_details=[
            make_line(n, 1, Quantity=quantity)
            for n, (*_, quantity) in enumerate(orders)
        ],
    )
    # With four customers, ranking above 0, 1, 2 or 3 others gives a score of 1, 2, 3 or 4.
    expected = [
        ("A", -1, 2, 20, 4, 4, 2),
        ("B", 1, 1, 20, 2, 1, 2),
        ("C", 1, 1, 50, 2, 1, 4),
        ("D", 31, 1, -10, 1, 1, 1),
    ]
    assert_same_rows(actual, expected)


def test_abc_classes_change_exactly_at_cumulative_share_thresholds(answer):
    quantities = {1: 5, 2: 80, 3: 5, 4: 10, 5: -3}
    actual = answer(
        "product_abc_classes",
        products=[{"ProductID": product_id} for product_id in range(1, 7)],
        order_headers=[make_header(1)],
        order_details=[
            make_line(1, product_id, Quantity=n) for product_id, n in quantities.items()
        ],
    )
    expected = [
        (2, 800, 1, 0.8, "A"),
        (4, 100, 2, 0.9, "B"),
        (1, 50, 3, 0.95, "B"),
        (3, 50, 4, 1.0, "C"),
        (6, 0, 5, 1.0, "C"),
        (5, -30, 6, 1.0, "C"),
    ]
    assert_same_rows(actual, expected)


def test_daily_order_backlog(answer):
    headers = [
        make_header(
            1,
            OrderDate="2024-01-01 23:00",
            RequiredDate="2024-01-02",
            ShippedDate="2024-01-04",
        ),
        make_header(2, OrderDate="2024-01-02"),
        make_header(
            3,
            OrderDate="2024-01-03",
            RequiredDate="2024-01-01",
            ShippedDate="2024-01-02",
        ),
        make_header(4, OrderDate="2024-01-04", RequiredDate="2024-01-01", ShipVia=None),
        make_header(5, OrderDate=None, ShipVia=9),
    ]
    counts_by_shipper = {
        1: [(1, 0), (2, 0), (2, 1), (1, 0)],
        None: [(0, 0), (0, 0), (0, 0), (1, 1)],
    }
    assert_same_rows(
        answer("daily_order_backlog", order_headers=headers),
        [
            (shipper_id, date(2024, 1, day), *counts)
            for shipper_id, daily_counts in counts_by_shipper.items()
            for day, counts in enumerate(daily_counts, start=1)
        ],
    )


def test_shipper_performance(answer):
    # The delays are -1, 0, 1 and 4 days. With four values, the 90th percentile is the largest.
    shipped_dates = [
        "2024-01-19 12:00",
        "2024-01-20 23:59",
        "2024-01-21",
        "2024-01-24",
        None,
    ]
    freight_costs = ["499.99", "500", "500.0005", None, "0"]
    headers = [
        make_header(
            order_id,
            RequiredDate="2024-01-20",
            ShippedDate=shipped_date,
            Freight=freight,
        )
        for order_id, (shipped_date, freight) in enumerate(
            zip(shipped_dates, freight_costs, strict=True)
        )
    ]
    actual = answer(
        "shipper_delivery_performance",
        shippers=table("ShipperID CompanyName", (1, "Swift"), (2, "Idle")),
        order_headers=[
            *headers,
            make_header(8, ShipVia=None, ShippedDate="2024-03-01"),
        ],
    )
    expected = [
        (
            1,
            2024,
            1,
            "Swift",
            5,
            4,
            2,
            1.0,
            4,
            Decimal("1499.9905"),
            Decimal("100.0001"),
        ),
        (None, 2024, 1, None, 1, 1, 0, None, None, 10, 0),
    ]
    assert_same_rows(actual, expected)


def test_revenue_restatements_report_every_cause(answer):
    change_log = [
        make_change(1, "2024-09-01", "D", {"OrderID": 0}),
        make_change(2, "2024-09-01", "U", make_header(1, Freight=None)),
        make_change(3, "2024-09-01", "U", make_header(2, OrderDate="2024-02-01")),
        make_change(4, "2024-09-01", "I", make_header(3)),
        make_change(4, "2024-09-01", "I", make_header(3)),
        make_change(5, "2024-09-01", "U", make_header(4)),
        make_change(7, "2024-09-01", "I", make_header(5, OrderDate="2024-01-31 23:59")),
        make_change(6, "2024-09-01", "D", {"OrderID": 5}),
    ]
    actual = answer(
        "revenue_restatements",
        order_headers=[
            make_header(0),
            make_header(1),
            make_header(2),
            make_header(4, ShipVia=None),
            make_header(5),
        ],
        order_details=[
            make_line(order_id, 1, Quantity=2**order_id) for order_id in range(6)
        ],
        order_updates=change_log,
    )
    expected = [
        (202401, "cancelled", 1, -10),
        (202401, "invalidated", 1, -20),
        (202401, "moved_out", 1, -40),
        (202402, "moved_in", 1, 40),
        (202401, "arrived", 1, 80),
        (202401, "repaired", 1, 160),
    ]
    assert_same_rows(actual, expected)


def test_change_log_reconciliation_includes_changes_through_extract_time(answer):
    change_log = [
        make_change(1, "2024-08-15 12:00:00", "U", make_customer("SAME", "Name")),
        make_change(2, "2024-08-15 12:00:01", "U", make_customer("SAME", "Later")),
        make_change(3, "2024-08-01", "U", make_customer("OFF", "Name", "Peru")),
        make_change(4, "2024-08-01", "I", make_customer("LOST")),
        make_change(5, "2024-08-01", "D", make_customer("STAYS")),
        make_change(6, "2024-08-01", "D", make_customer("GONE")),
    ]
    actual = answer(
        "change_log_agreement",
        customers=[
            make_customer("SAME", "Name"),
            make_customer("OFF", "name"),
            make_customer("STAYS"),
            make_customer("X"),
        ],
        customer_updates=change_log,
        order_headers=[make_header(1)],
        order_updates=[
            make_change(1, "2024-08-01", "U", make_header(1, Freight="10.0001"))
        ]
        * 2,
    )
    expected = [
        ("customers", "agrees", None, 2),
        ("customers", "differs", "CompanyName,Country", 1),
        ("customers", "missing", None, 1),
        ("customers", "not_deleted", None, 1),
        ("order_headers", "differs", "Freight", 1),
    ]
    assert_same_rows(actual, expected)


def test_firms_are_resolved_by_transitive_account_links_not_name_alone(answer):
    # The phone numbers are synthetic.
    customers = [
        make_customer("A", "Sol", "Peru", PostalCode="01"),
        make_customer("B", " SOL", "peru", PostalCode="01", Phone="(1) 23"),
        make_customer("C", "Luna", None, Phone="123"),
        make_customer("D", "Sol", "Peru", PostalCode="02", Phone="000"),
        make_customer("E", "Sol", "Peru", Phone="000"),
    ]
    actual = answer(
        "revenue_by_firm",
        customers=customers,
        order_headers=[
            make_header(order_id, CustomerID=customer_id)
            for order_id, customer_id in enumerate("BCDX")
        ],
        order_details=[
            make_line(0, 1),
            make_line(0, 1),
            make_line(1, 1),
            make_line(2, 1, Quantity=7),
            make_line(3, 1),
        ],
    )
    assert_same_rows(
        actual, [("A", "Sol", "Peru", 3, 30, 2), ("D", "Sol", "Peru", 1, 70, 1)]
    )


def test_stock_is_allocated_by_earliest_due_date_without_double_allocation(answer):
    due_dates = {
        1: None,
        2: "2024-02-02",
        3: "2024-02-02",
        4: "2024-02-01",
        5: "2024-01-01",
    }
    actual = answer(
        "open_order_allocation",
        products=table(
            "ProductID UnitsInStock UnitsOnOrder",
            (1, 5, 3),
            (2, -4, 32767),
            (3, 32767, 9),
        ),
        order_headers=[
            *(
                make_header(order_id, RequiredDate=due_date)
                for order_id, due_date in due_dates.items()
            ),
            make_header(6, RequiredDate="2024-01-01", ShippedDate="2024-01-02"),
        ],
        order_details=[
            *(make_line(order_id, 1, Quantity=2) for order_id in (1, 2, 3, 4, 4, 6)),
            *(make_line(5, product_id) for product_id in (2, 3, 404)),
            make_line(4, 2, Quantity=-1),
        ],
    )
    expected = [
        (4, 1, 4, 4, 0, 0, "ready"),
        (2, 1, 2, 1, 1, 0, "waiting"),
        (3, 1, 2, 0, 2, 0, "waiting"),
        (1, 1, 2, 0, 0, 2, "short"),
        (5, 2, 1, 0, 1, 0, "short"),
        (5, 3, 1, 1, 0, 0, "short"),
        (5, 404, 1, 0, 0, 1, "short"),
    ]
    assert_same_rows(actual, expected)


def test_order_lifecycle_milestones(answer):
    def august(day, hour=0):
        return datetime(2024, 8, day, hour)

    change_log = [
        make_change(1, august(1), "I", make_header(1)),
        make_change(2, august(2), "U", make_header(1, RequiredDate=august(10))),
        make_change(3, august(15, 12), "U", make_header(1, RequiredDate=august(16))),
        make_change(4, august(16), "D", {"OrderID": 1}),
        make_change(
            5,
            august(20),
            "I",
            make_header(1, RequiredDate=august(20), ShippedDate=august(19, 12)),
        ),
        make_change(6, august(3), "D", {"OrderID": 2}),
    ]
    actual = answer(
        "order_lifecycle_fact",
        order_headers=[make_header(1, RequiredDate=august(18)), make_header(3)],
        order_updates=change_log[::-1] + change_log,
    )
    expected = [
        (
            1,
            "shipped",
            august(1),
            None,
            august(10),
            august(20),
            august(19, 12),
            3,
            -1,
            9,
        ),
        (2, "cancelled", None, august(3), None, None, None, 0, 0, 0),
        (3, "open", None, None, None, None, None, 0, 0, 0),
    ]
    assert_same_rows(actual, expected)

"""Tests for freight allocation, checked against exact rational arithmetic."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from tallystar.plans.logistics import freight_allocation
from tests.support.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.settings import changed_settings
from tests.support.tables import make_header, make_line, write_source


def test_allocations_are_proportional_and_sum_to_order_freight(spark, awkward):
    result_df = freight_allocation(spark, awkward)
    assert_matches_definition(
        result_df.drop("allocated_freight"), "order_product_revenue", awkward
    )
    rows_by_order = defaultdict(list)
    for row in result_df.collect():
        rows_by_order[row.OrderID].append(row)
    for products in rows_by_order.values():
        freight = Fraction(products[0].FraisTransport)
        clipped_revenues = [
            max(Fraction(product.ChiffreAffaires), 0) for product in products
        ]
        weights = (
            clipped_revenues if any(clipped_revenues) else [1] * len(clipped_revenues)
        )
        allocations = [Fraction(product.allocated_freight) for product in products]
        assert sum(allocations) == freight
        for allocation, weight in zip(allocations, weights, strict=True):
            assert abs(allocation - freight * weight / sum(weights)) <= Fraction(
                1, 10_000
            )
            assert weight or not allocation


def test_allocation_is_unchanged_when_large_orders_span_partitions(
    spark, spread, tmp_path
):
    lines = [make_line(1, product, Quantity=product % 7 - 1) for product in range(500)]
    returns = [make_line(2, product, Quantity=-1) for product in range(300)]
    source = write_source(
        tmp_path,
        order_headers=[make_header(1), make_header(2)],
        order_details=lines + returns,
    )
    multi_partition_rows = collect_rows(freight_allocation(spark, source))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(
            multi_partition_rows, collect_rows(freight_allocation(spark, source))
        )


def test_near_maximum_freight_is_allocated_exactly(spark, tmp_path):
    freight = Decimal("999999999999999.9998")
    lines = [make_line(1, product, UnitPrice=10**9) for product in range(3)]
    source = write_source(
        tmp_path, order_headers=[make_header(1, Freight=freight)], order_details=lines
    )
    allocations = [
        amount
        for (amount,) in collect_rows(
            freight_allocation(spark, source), "allocated_freight"
        )
    ]
    assert sum(allocations) == freight
    assert max(allocations) - min(allocations) == Decimal("0.0001")


def test_empty_source_returns_no_rows(spark, empty):
    assert freight_allocation(spark, empty).isEmpty()

"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tallystar.plans import estimates
from tallystar.sources import open_source
from tests.support.comparison import assert_same_rows, run_sql_definition, collect_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts(spark, source):
    exact_rows = run_sql_definition("exact_distinct_kpis", source)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_distinct_kpis(spark, source))
    }
    assert actual == {row[:3]: approx_count(row[3:]) for row in exact_rows}


def test_rolling_active_customers(spark, source):
    buyers_by_day = dict(run_sql_definition("daily_buyers", source))

    def count_active(day, window_days):
        days = (day - timedelta(offset) for offset in range(window_days))
        return len(
            set().union(*(buyers_by_day.get(window_day, []) for window_day in days))
        )

    actual = collect_rows(estimates.approx_rolling_active_customers(spark, source))
    assert len(actual) == (
        (max(buyers_by_day) - min(buyers_by_day)).days + 1 if buyers_by_day else 0
    )
    for day, order_count, *estimated_counts in actual:
        assert order_count == len(buyers_by_day.get(day, []))
        assert estimated_counts == approx_count(
            [count_active(day, 30), count_active(day, 90)]
        )


def test_basket_percentiles_are_order_values_within_rank_tolerance(spark, source):
    groups = run_sql_definition("sorted_order_values", source)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_basket_quantiles(spark, source))
    }
    assert len(actual) == len(groups)
    for country, year, values in groups:
        count, *percentiles = actual[country, year]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_frequent_products(spark, source):
    counts = dict(run_sql_definition("product_line_counts", source))
    total = sum(counts.values())
    actual = collect_rows(estimates.approx_frequent_products(spark, source))
    assert {row[0] for row in actual} >= {
        key for key in counts if counts[key] >= 0.002 * total
    }
    for product, line_count, total_lines in actual:
        assert total_lines == total
        assert counts[product] >= 0.001 * total
        assert abs(line_count - counts[product]) <= 0.001 * total


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, empty):
    lines_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "id AS OrderID",
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS ProductID",
        *(f"NULL AS {name}" for name in ("UnitPrice", "Quantity", "Discount")),
    )
    source = open_source(spark, empty).replacing(order_details=lines_df)
    actual = collect_rows(estimates.approx_frequent_products(spark, source))
    assert actual == [(-1, pytest.approx(2000, abs=1000), 1_000_000)]


def test_sampled_revenue(spark, source):
    yearly_moments = run_sql_definition("yearly_order_moments", source)
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.sampled_revenue_estimate(spark, source))
    }
    assert len(actual) == len(yearly_moments)
    for year, count, revenue, sum_of_squares in yearly_moments:
        order_count, sample_size, estimate = actual[year]
        assert order_count == count
        assert abs(sample_size - count / 10) <= 1.5 * math.sqrt(count)
        assert abs(estimate - revenue) <= 18 * math.sqrt(sum_of_squares)


def test_sampling_is_independent_of_row_order(spark, small):
    tables = open_source(spark, small)
    shuffled = tables.replacing(order_details=tables.order_details.repartition(5))
    assert_same_rows(
        *(
            collect_rows(estimates.sampled_revenue_estimate(spark, source))
            for source in (tables, shuffled)
        )
    )

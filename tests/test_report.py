"""Tests for the sales report and its component queries."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tallystar.plans.report import (
    alltime_summary,
    latest_summary_rows,
    summary,
    top_customer_share,
)
from tallystar.sources import open_source
from tests.support.comparison import assert_same_rows, run_sql_definition, collect_rows

TINY_AMOUNT = Decimal("0.0113")


def test_alltime_summary_is_sorted_by_revenue_and_has_no_years(spark, spread, example):
    summary_df = alltime_summary(spark, example)
    assert collect_rows(summary_df, "ChiffreAffaires") == [
        (150,),
        (115,),
        (85,),
        (50,),
        (TINY_AMOUNT,),
    ]
    assert collect_rows(summary.profile(summary_df)) == [(None, None, 3, 3, 5)]


def test_customers_with_same_name_are_aggregated_together(spark, example):
    tables = open_source(spark, example)
    same_name_tables = tables.replacing(
        customers=tables.customers.withColumn("CompanyName", F.lit("Same"))
    )
    assert collect_rows(top_customer_share(spark, same_name_tables)) == [
        (1, "Same", 400 + TINY_AMOUNT, 1.0)
    ]


@pytest.mark.parametrize("count", [1, 3, 40])
def test_latest_summary_rows_match_full_summary(spark, awkward, count):
    all_rows = run_sql_definition("latest_summary_rows", awkward)
    result_df = latest_summary_rows(spark, awkward, count=count)
    assert_same_rows(
        collect_rows(result_df), [row for row in all_rows if row[1] <= count]
    )

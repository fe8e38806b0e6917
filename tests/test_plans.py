"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from tallystar.plans import report
from tallystar.queries import QUERIES
from tallystar.sources import open_source
from tests.support.settings import changed_settings

SIDE_EFFECT_FREE_QUERIES = [
    "sales_star_lines",
    "monthly_summary",
    "monthly_summary_by_order_date",
    "revenue_by_year",
    "revenue_hierarchy",
    "load_rejects",
    "orphan_keys",
    "revenue_reconciliation",
    "source_column_profile",
    "repeated_order_lines",
    "sales_cube",
    "monthly_revenue_growth",
    "price_volume_bridge",
    "top_products_per_country",
    "supplier_scorecard",
    "cohort_retention",
    "customer_reorder_gaps",
    "shipper_delivery_performance",
    "approx_distinct_kpis",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", SIDE_EFFECT_FREE_QUERIES)
def test_plan_has_no_single_partition_python_cartesian_or_broadcast_nodes(
    spark, spread, small, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small))
    assert not re.search("SinglePartition|Python|Cartesian|Broadcast", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small, plan_of):
    plan = plan_of(report.top_customer_share(spark, small))
    assert "ReadSchema: struct<CustomerID:string,CompanyName:string>" in plan
    assert "ReadSchema: struct<ProductID:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(Freight\)", plan)


def test_top_n_per_group_applies_limit_before_shuffle(spark, small, plan_of):
    plan = plan_of(QUERIES["top_products_per_country"](spark, small))
    assert re.search("WindowGroupLimit .* 5, Partial", plan)


def test_distinct_order_count_reuses_order_join_partitioning(
    spark, spread, small, plan_of
):
    tables = open_source(spark, small)
    source = tables.replacing(categories=tables.categories.hint("broadcast"))
    plan = plan_of(report.monthly_summary(spark, source))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*Client", plan)) == 1


@pytest.fixture
def split_joins(spark, spread, small, plan_of):
    """Return a function that runs a query on skewed data and returns its AQE skew join keys.

    Each skewed column has a single hot key on about a third of the rows.
    """

    def build_skewed_key_expr(default_expr, name):
        return f"if(pmod(hash(id, '{name}'), 3) = 0, 1, {default_expr}) AS {name}"

    base_df = spark.range(0, 60_000, numPartitions=8)
    tables = open_source(spark, small)
    source = tables.replacing(
        order_details=base_df.selectExpr(
            build_skewed_key_expr("id", "OrderID"),
            build_skewed_key_expr("id", "ProductID"),
            *(f"id % 100 AS {name}" for name in ("UnitPrice", "Quantity", "Discount")),
        ),
        order_headers=base_df.selectExpr(
            build_skewed_key_expr("id", "CustomerID"),
            *(
                f"id AS {name}"
                for name in ("OrderID", "EmployeeID", "ShipVia", "Freight")
            ),
            *(
                f"'2024-01-01' AS {name}Date"
                for name in ("Order", "Required", "Shipped")
            ),
        ),
        customers=base_df.selectExpr(
            *(f"id AS {name}" for name in tables.customers.columns)
        ),
    )
    cancellations_df = source.order_headers.selectExpr(
        "*", "OrderID AS ChangeID", "OrderDate AS ChangedAt", "'D' AS Operation"
    )
    source = source.replacing(order_updates=cancellations_df)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def get_skew_join_keys(query_name):
        with changed_settings(spark, skew_join_conf):
            result_df = QUERIES[query_name](spark, source)
            result_df.toArrow()
        return set(
            re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", plan_of(result_df))
        )

    return get_skew_join_keys


def test_skew_join_applies_to_order_customer_and_product_keys(split_joins):
    assert split_joins("monthly_summary") >= {"OrderID", "CustomerID", "ProductID"}


def test_skew_join_applies_when_joining_per_order_results(split_joins):
    assert "OrderID" in split_joins("revenue_restatements")

"""Job that builds the sales report tables from a stored warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.concurrency import run_together
from tallystar.errors import MissingTableError
from tallystar.functions.money import MONEY_TOTAL_TYPE
from tallystar.plans.report import charts, summary
from tallystar.plans.report.headline import (
    exact_average_basket,
    compute_headline_kpis,
    format_headline_labels,
)
from tallystar.quality.audit import audit_tables
from tallystar.scratch import materialize
from tallystar.sources import Source, StoreTarget, Target, open_store, open_target
from tallystar.sources.store import Snapshot
from tallystar.warehouse.refresh import warehouse_full_refresh
from tallystar.warehouse.sales import sum_revenue
from tallystar.warehouse.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    REPORT_TABLES,
)


def write_sales_report(
    spark: SparkSession,
    warehouse: Target,
    output: StoreTarget = None,
    report_time: datetime = EXTRACT_TIME,
    time_axis: summary.TimeAxis = "load",
) -> Snapshot:
    """Atomically write the report tables to the `output` directory and return their snapshot.

    The tables are `sources` (the warehouse's row counts), `summary`, `headline`, `profile`,
    `preview` and the charts `yearly_revenue`, `top_customers`, `categories` and `countries`. They
    cover every sale.
    """
    snapshot = open_target(spark, warehouse).snapshot()
    audit_df = audit_tables(snapshot)
    missing = [
        row.table_name for row in audit_df.where("required AND NOT available").collect()
    ]
    if missing:
        raise MissingTableError(
            f"Load the warehouse first: it lacks {', '.join(missing)}"
        )

    star_dfs = [
        snapshot.read(spec.name, spec.schema)
        for spec in (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)
    ]
    report_store = open_store(spark, output)
    with report_store.update() as update:
        update.write("summary", summary.summarize_warehouse(*star_dfs, time_axis))
        summary_df = update.read("summary")

        def write_table(
            name: str, builder: Callable[[DataFrame], DataFrame], df: DataFrame
        ) -> None:
            update.write(name, builder(df))

        def write_figures() -> None:
            run_together(
                spark,
                [
                    partial(write_table, *spec)
                    for spec in _get_figure_specs(summary_df, report_time)
                ],
            )

        write_preview = partial(write_table, "preview", summary.preview, summary_df)
        write_sources = partial(update.write, "sources", audit_df.coalesce(1))
        run_together(spark, [write_figures, write_preview, write_sources])
    return report_store.snapshot()


def _get_figure_specs(
    rows: DataFrame, report_time: datetime
) -> list[tuple[str, Callable, DataFrame]]:
    """Return (table name, builder, input DataFrame) for each aggregated report table.

    The summary is nearly as large as the fact table, so all inputs are computed in a single scan.
    """

    def build_headline(customer_totals: DataFrame) -> DataFrame:
        return compute_headline_kpis(customer_totals).select(
            "*", *format_headline_labels(report_time)
        )

    customer_keys = ["Annee", "Pays", "Client"]
    product_keys = ["Produit", "Categorie"]
    totals = materialize(
        rows.groupingSets(
            [customer_keys, product_keys], *customer_keys, *product_keys
        ).agg(
            (F.grouping("Client") == 0).alias("is_customer"),
            sum_revenue(),
            F.sum("NombreCommandes").alias("NombreCommandes"),
            F.when(F.grouping("Client") == 0, F.count("*")).alias("rows"),
        )
    )
    customer_totals = totals.where("is_customer")
    product_totals = totals.where("NOT is_customer")
    return [
        ("categories", charts.category_ranking, product_totals),
        ("headline", build_headline, customer_totals),
        ("yearly_revenue", charts.yearly_revenue, customer_totals),
        ("top_customers", charts.top_customers, customer_totals),
        ("countries", charts.country_tree, customer_totals),
        ("profile", partial(summary.profile, rows=F.col("rows")), totals),
    ]


def sales_report(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load a new warehouse, write its report and return the report metrics in long format."""
    warehouse = open_target(spark, None)
    warehouse_full_refresh(spark, source, warehouse, load_time, specs=REPORT_TABLES)
    return flatten_report(write_sales_report(spark, warehouse, report_time=load_time))


def flatten_report(report: Snapshot) -> DataFrame:
    """Flatten a stored report into rows of (`section`, `label`, `sublabel`, `value`)."""
    headline = report.read("headline")
    kpis = headline.select(
        F.col("ChiffreAffaires").alias("revenue"),
        F.col("NombreCommandes").cast(MONEY_TOTAL_TYPE).alias("orders"),
        exact_average_basket().cast(MONEY_TOTAL_TYPE).alias("basket"),
    ).unpivot([], None, "kpi", "figure")
    with_sales = headline.where(F.col("NombreCommandes") > 0)
    customer_nodes = report.read("countries").where(F.col("level") == "customer")
    sections = [
        _build_section("kpi", kpis, "kpi", value="figure"),
        _build_section("year", report.read("yearly_revenue"), "Annee"),
        _build_section("category", report.read("categories"), "Categorie"),
        _build_section("top_customer", report.read("top_customers"), "Client"),
        _build_section(
            "best_customer", with_sales, "best_customer", value="best_customer_revenue"
        ),
        _build_section(
            "best_country", with_sales, "best_country", value="best_country_revenue"
        ),
        _build_section("country_customer", customer_nodes, "Pays", F.col("Client")),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_section(
    name: str,
    rows: DataFrame,
    label: str,
    sublabel: Column | None = None,
    value: str = "ChiffreAffaires",
) -> DataFrame:
    return rows.select(
        F.lit(name).alias("section"),
        F.col(label).cast("string").alias("label"),
        F.lit(sublabel).cast("string").alias("sublabel"),
        F.col(value).alias("value"),
    )

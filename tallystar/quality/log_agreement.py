"""Reconciliation of an extract against its change logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.operators.changes import is_deletion, get_latest_changes
from tallystar.sources import Source, open_source

_CHANGE_LOG_BY_TABLE = {
    "customers": "customer_updates",
    "order_headers": "order_updates",
}


def change_log_agreement(
    spark: SparkSession, source: Source, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the customers and orders on which the extract and the change logs agree or differ.

    The extract, taken at `as_of`, should reflect every change up to that time. Any finding other
    than `agrees` means one side is missing data, so incremental merges and full loads will diverge.
    """
    tables = open_source(spark, source)
    customer_findings, order_findings = (
        reconcile_with_change_log(tables[name], tables[log_name], as_of).withColumn(
            "table_name", F.lit(name)
        )
        for name, log_name in _CHANGE_LOG_BY_TABLE.items()
    )
    findings = customer_findings.unionByName(order_findings, allowMissingColumns=True)
    return findings.groupBy("table_name", "finding", "columns").agg(
        F.count("*").alias("key_count")
    )


def reconcile_with_change_log(
    table: DataFrame, change_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare a table, keyed by its first column, with each key's latest change up to `as_of`.

    The `finding` is `agrees`, `missing` from the table, `not_deleted` from it, or `differs`, in
    which case `columns` lists the mismatched columns.
    """
    key, *attributes = table.columns
    expected_df = get_latest_changes(
        change_log.where(F.col("ChangedAt") <= timestamp_ntz_literal(as_of)), key
    )
    actual_df = table.select(key, F.struct(*attributes).alias("row"))
    actual_row = F.col("row")
    mismatched_cols = F.concat_ws(
        ",",
        *(
            F.when(~actual_row[name].eqNullSafe(F.col(name)), name)
            for name in attributes
        )
    )
    finding = (
        F.when(
            is_deletion(),
            F.when(actual_row.isNull(), "agrees").otherwise("not_deleted"),
        )
        .when(actual_row.isNull(), "missing")
        .when(mismatched_cols != "", "differs")
        .otherwise("agrees")
    )
    return expected_df.join(actual_df, key, "left").select(
        key,
        finding.alias("finding"),
        F.when(finding == "differs", mismatched_cols).alias("columns"),
    )

"""Detection of duplicate customer accounts that belong to the same company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import fold_case
from tallystar.operators.components import find_components_from_memberships
from tallystar.operators.joins import attach
from tallystar.sources import Source, open_source


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that match, directly or transitively, on name and location or on phone number.

    Each account gets its group's smallest `CustomerID` as `master_id`, along with the group size.
    """
    customers = open_source(spark, source).customers
    match_keys = F.array_compact(F.array(_company_match_key(), _phone_match_key()))
    duplicates = find_components_from_memberships(
        customers.select(
            F.col("CustomerID").alias("id"), F.explode(match_keys).alias("key")
        )
    )
    duplicate_counts = duplicates.groupBy(F.col("leader").alias("master_id")).count()
    with_master_id = customers.join(
        duplicates, F.col("CustomerID") == F.col("id"), "left"
    ).select("CustomerID", F.coalesce("leader", "CustomerID").alias("master_id"))
    return attach(with_master_id, duplicate_counts, ["master_id"], "left").select(
        "CustomerID", "master_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def _company_match_key() -> Column:
    """Return the trimmed, case-folded name, postal code and country, or null if any is blank."""
    parts = [
        fold_case(F.trim(name)) for name in ("CompanyName", "PostalCode", "Country")
    ]
    name, postal_code, country = parts
    return F.when((name != "") & (postal_code != "") & (country != ""), F.array(*parts))


def _phone_match_key() -> Column:
    """Return the phone number's digits, or null for placeholders such as `n/a` and `000-0000`."""
    return F.when(
        F.col("Phone").rlike("[1-9]"), F.array(F.regexp_replace("Phone", "[^0-9]", ""))
    )

"""Type 2 slowly changing dimension (SCD2) tracking each customer's name and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.changes import is_deletion, get_latest_changes
from tallystar.operators.windows import OrderedGroups
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, Target, open_source, publish_table

CUSTOMER_HISTORY_TABLE = "Dim_Client_Historique"
TRACKED_COLUMNS = ("CompanyName", "City", "Country")


def dim_customer_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load `Dim_Client_Historique` with a version for every change of name, city or country.

    A version is valid from `DateDebut` (inclusive) to `DateFin` (exclusive). A customer with no
    logged changes has a single version with a null start date.
    """
    tables = open_source(spark, source)
    unchanged_df = tables.customers.join(
        tables.customer_updates, "CustomerID", "anti"
    ).select("CustomerID", F.lit(1).alias("version_no"), *TRACKED_COLUMNS)
    history_df = change_log_to_versions(tables.customer_updates).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    return publish_table(
        target,
        CUSTOMER_HISTORY_TABLE,
        history_df.withColumn("Actif", F.isnull("DateFin")),
    )


def change_log_to_versions(change_log: DataFrame) -> DataFrame:
    """Convert a change log to SCD2 versions, using only the last change per customer and timestamp."""
    window = OrderedGroups(["CustomerID"], ["ChangedAt"])
    changes_df = get_latest_changes(change_log, "CustomerID", "ChangedAt").select(
        "CustomerID",
        "ChangedAt",
        F.struct(is_deletion().alias("gone"), *TRACKED_COLUMNS).alias("state"),
    )
    lagged_df = window.last_before(window.split(changes_df), previous=F.col("state"))
    events_df = checkpoint_frame(
        lagged_df.where(~F.col("state").eqNullSafe(F.col("previous"))).drop("previous")
    )

    # Every event closes the most recently opened version, and all except deletions open a new one.
    opens_version = ~F.col("state.gone")
    running_counts_df = window.totals_before(
        events_df, opened=opens_version.cast("int")
    )
    is_version_start = F.col("version_no") > F.col("opened")
    return (
        running_counts_df.withColumn(
            "version_no",
            F.explode(
                F.sequence("opened", F.col("opened") + opens_version.cast("int"))
            ),
        )
        .where(F.col("version_no") > 0)
        .groupBy("CustomerID", "version_no")
        .agg(
            *(
                F.max(F.when(is_version_start, F.col("state")[name])).alias(name)
                for name in TRACKED_COLUMNS
            ),
            F.max(F.when(is_version_start, F.col("ChangedAt"))).alias("DateDebut"),
            F.min(F.when(~is_version_start, F.col("ChangedAt"))).alias("DateFin"),
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
    )

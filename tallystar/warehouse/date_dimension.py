"""The date dimension referenced by the fact table's date key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key, month_name
from tallystar.sources import Source, Target, open_source, publish_table

DATE_DIMENSION_TABLE = "Dim_Temps"


def dim_date_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load `Dim_Temps` with one row per day, covering full years from the first order to the last."""
    date_bounds = open_source(spark, source).order_headers.agg(
        F.make_date(F.year(F.min("OrderDate")), F.lit(1), F.lit(1)).alias("first"),
        F.make_date(F.year(F.max("OrderDate")), F.lit(12), F.lit(31)).alias("last"),
    )
    day = F.col("DateJour")
    dim_date = date_bounds.select(
        F.explode(F.sequence("first", "last")).alias("DateJour")
    ).select(
        date_key(day).alias("TempsID"),
        day,
        F.year(day).alias("Annee"),
        F.quarter(day).alias("Trimestre"),
        F.month(day).alias("Mois"),
        month_name(F.month(day)).alias("NomMois"),
        F.dayofmonth(day).alias("Jour"),
        (F.weekday(day) + 1).alias("JourSemaine"),
    )
    return publish_table(target, DATE_DIMENSION_TABLE, dim_date)

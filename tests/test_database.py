"""Tests for JDBC sources and warehouses, using a Derby database embedded in Spark's JVM."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallystar.errors import IncompleteWriteError, UnrepresentableTimestampError
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.sources import Database, open_source
from tallystar.sources.schemas import BIGINT, TEXT, TIMESTAMP
from tests.support.comparison import assert_same_rows, collect_rows


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )


def populate_database(database, folder, table_names):
    tables = open_source(database.spark, folder)
    for table_name in table_names:
        database.write(table_name, tables[table_name])


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        (BIGINT, [-(2**63), -1, 0, 0, 7, 2**40, 2**63 - 1, None]),
        (BIGINT, [5, 5, None]),
        (BIGINT, []),
        (TEXT, ["", " A", "0", "9Z", "A", "I", "R1", "ZZ", "a", "%", "É", None]),
    ],
)
def test_parallel_reads_return_every_row_once(spark, database, kind, keys):
    schema = build_schema(id=kind)
    database.write("numbers", create_local_dataframe(spark, zip(keys), schema))
    assert_same_rows(collect_rows(database.read("numbers", schema)), zip(keys))


def test_read_partitions_are_balanced_despite_outlier_ids(spark, database):
    database.write(
        "numbers", spark.range(102).selectExpr("if(id < 100, id, id << 40) AS id")
    )
    df = database.read("numbers", build_schema(id=BIGINT))
    partition_sizes = collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    assert sorted(partition_sizes) == [(25,), (25,), (25,), (27,)]


def test_truncate_option_preserves_table_definition(spark, database):
    database.execute('CREATE TABLE numbers ("id" BIGINT PRIMARY KEY)')
    for row_count in (5, 3):
        replace(database, options={"truncate": "true"}).write(
            "numbers", spark.range(row_count)
        )
    assert database.row_count("numbers") == 3
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("INSERT INTO numbers VALUES 0")


@pytest.fixture
def pacific_jvm(spark):
    timezone_class = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/Los_Angeles"))
    yield
    timezone_class.setDefault(original_timezone)


def make_morning_timestamps(spark, *date_parts):
    rows = [(hour, datetime(*date_parts, hour, 30, 0, 123456)) for hour in range(12)]
    return create_local_dataframe(
        spark, [*rows, (12, None)], build_schema(id=BIGINT, moment=TIMESTAMP)
    )


def test_timestamps_keep_wall_clock_time_regardless_of_jvm_timezone(
    spark, database, pacific_jvm
):
    timestamps_df = make_morning_timestamps(spark, 2023, 11, 5)
    database.write("times", timestamps_df)
    sql = 'SELECT "id", "moment", HOUR("moment") AS "hour" FROM times'
    stored_df = database.query(
        sql, build_schema(id=BIGINT, moment=TIMESTAMP, hour=BIGINT), "times"
    )
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(timestamps_df.withColumn("hour", F.hour("moment"))),
    )


def test_timestamp_in_dst_gap_is_rejected_unless_stored_as_text(
    spark, database, pacific_jvm
):
    timestamps_df = make_morning_timestamps(spark, 2024, 3, 10)
    database.write("times", timestamps_df.where("id != 2"))
    with pytest.raises(
        UnrepresentableTimestampError, match="2024-03-10 02:30:00.123456"
    ):
        database.write("times", timestamps_df)
    assert database.row_count("times") == 12
    replace(database, times_as_text=True).write("times", timestamps_df)
    assert_same_rows(
        collect_rows(database.read("times", timestamps_df.schema)),
        collect_rows(timestamps_df),
    )


def test_rewrites_table_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    should_duplicate = iter([True, False, True, True, True])

    def write_and_maybe_duplicate(writer, url, table, mode):
        original_jdbc(writer, url, table, mode)
        if next(should_duplicate):
            original_jdbc(writer, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_maybe_duplicate)
    database.write("numbers", spark.range(10))
    assert database.row_count("numbers") == 10
    with pytest.raises(IncompleteWriteError, match="20 rows instead of 10"):
        database.write("numbers", spark.range(10))


def test_repr_omits_credentials(spark):
    # The password is a dummy value used only in this test.
    database = Database(
        spark, "jdbc:derby:x;password=hidden", options={"password": "hidden"}
    )
    assert "hidden" not in repr(database)

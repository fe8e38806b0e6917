"""Tests that session tuning never overrides configuration set by the user."""

from tallystar.session import get_shuffle_partitions, tune_shuffle_partitions
from tallystar.sources import ParquetFolder, open_source, publish_table

SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
TERABYTE = 1 << 40


def test_skew_join_optimization_is_enabled_unless_explicitly_disabled(spark, empty):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(SKEW_JOIN_KEY, "false")
    for session in (default_session, configured_session):
        open_source(session, empty)
    assert (
        default_session.conf.get(SKEW_JOIN_KEY),
        configured_session.conf.get(SKEW_JOIN_KEY),
    ) == ("true", "false")


def test_shuffle_partitions_scale_with_input_size_unless_explicitly_set(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, TERABYTE)
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 1000)
    assert get_shuffle_partitions(session) == 200
    tune_shuffle_partitions(session, TERABYTE)
    assert get_shuffle_partitions(session) == 32_768


def test_table_sizes_are_available_without_scanning_data(spark, example, store):
    assert ParquetFolder(spark, example).size("order_details") > 0
    assert store.snapshot().size("a") == 0
    publish_table(store, "a", spark.range(1))
    assert store.snapshot().size("a") > 0

"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.queries import QUERIES
from tallystar.sources import TableStore
from tallystar.sources.filesystem import HadoopFolder
from tallystar.sources.schemas import SOURCE_SCHEMAS
from tallystar.streaming import stream_fact_load
from tallystar.streaming.fact import STREAMING_FACT_TABLE, STREAMING_QUARANTINE_TABLE
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_matches_definition, collect_rows
from tests.support.tables import (
    append_rows,
    make_change,
    make_header,
    make_line,
    count_rows_on_disk,
    write_source,
)

STREAMED_TABLES = {
    "stream_fact_load": ["order_details"],
    "stream_daily_revenue": ["order_details"],
    "stream_top_customers": ["order_details"],
    "stream_order_line_match": ["order_details", "order_headers"],
    "stream_order_state": ["order_updates"],
    "stream_late_shipment_alerts": ["order_updates"],
    "stream_order_intake": ["order_updates"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_output_with_crashes_before_and_after_commit(
    spark, store, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=11)
    streamed_tables = STREAMED_TABLES[name]
    source = write_source(
        tmp_path / "source", **tables | dict.fromkeys(streamed_tables, [])
    )
    original_create_text = HadoopFolder.create_text

    def append_batch(batch_index):
        for table in streamed_tables:
            append_rows(source, table, tables[table][batch_index::3])

    def crash_before_commit(*_):
        raise ConnectionError

    def crash_after_commit(*args):
        original_create_text(*args)
        raise ConnectionError

    append_batch(0)
    QUERIES[name](spark, source, store)
    append_batch(1)
    for crash in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(HadoopFolder, "create_text", crash)
            QUERIES[name](spark, source, store)
    append_batch(2)
    assert_matches_definition(QUERIES[name](spark, source, store), name, source)


def test_invalid_lines_are_quarantined_once(spark, store, tmp_path):
    lines = [make_line(1, 1), make_line(1, 2, Quantity=None), make_line(2, 3)]
    source = write_source(
        tmp_path / "source", order_headers=[make_header(1)], order_details=lines
    )
    for _ in range(2):
        assert collect_rows(stream_fact_load(spark, source, store), "ProductID") == [
            (1,)
        ]
    quarantine_df = store.read(STREAMING_QUARANTINE_TABLE)
    assert collect_rows(quarantine_df, "ProductID", "reasons") == [
        (2, "Quantity:missing")
    ]


def test_stream_resumes_after_compaction(spark, store, tmp_path):
    source = write_source(tmp_path / "source", order_headers=[make_header(1)])
    for product_id in range(3):
        append_rows(source, "order_details", [make_line(1, product_id)])
        stream_fact_load(spark, source, store)
        store.compact(STREAMING_FACT_TABLE)
    assert sorted(collect_rows(store.read(STREAMING_FACT_TABLE), "ProductID")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(store.read(STREAMING_FACT_TABLE).inputFiles()) == 1


def test_stream_fails_when_checkpoint_is_lost(
    spark, example, store, tmp_path, monkeypatch
):
    stream_fact_load(spark, example, store)
    monkeypatch.setattr(
        TableStore, "stream_checkpoint", lambda *_: str(tmp_path / "elsewhere")
    )
    with pytest.raises(StreamingQueryException, match="does not match its stored rows"):
        stream_fact_load(spark, example, store)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_empty_input_directory_produces_empty_table(spark, empty, tmp_path, name):
    for table in SOURCE_SCHEMAS.keys() - STREAMED_TABLES[name]:
        append_rows(tmp_path, table, [])
    (tmp_path / f"{STREAMED_TABLES[name][0]}.parquet").mkdir()
    assert_matches_definition(QUERIES[name](spark, tmp_path), name, empty)


@pytest.mark.parametrize(
    ("name", "most_rows"), [("stream_order_state", 4), ("stream_top_customers", 26)]
)
def test_small_batch_has_bounded_write_amplification(
    spark, store, tmp_path, name, most_rows
):
    customer_ids = range(600)
    source = write_source(
        tmp_path / "source",
        customers=[
            {"CustomerID": str(n), "CompanyName": str(n), "Country": str(n % 20)}
            for n in customer_ids
        ],
        products=[{"ProductID": 1}],
        order_headers=[make_header(n << 20, CustomerID=str(n)) for n in customer_ids],
        order_details=[make_line(n << 20, 1, Quantity=n) for n in customer_ids],
    )
    QUERIES[name](spark, source, store)
    initial_row_count = count_rows_on_disk(tmp_path / "store")
    order_ids = (0, 599 << 20)
    append_rows(
        source,
        "order_details",
        [make_line(n, 1, Quantity=-599 if n else 999) for n in order_ids],
    )
    append_rows(
        source,
        "order_updates",
        [make_change(n, "2024-09-01", "U", make_header(n)) for n in order_ids],
    )
    assert_matches_definition(QUERIES[name](spark, source, store), name, source)
    assert count_rows_on_disk(tmp_path / "store") - initial_row_count <= most_rows

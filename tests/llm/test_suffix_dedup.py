"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.anchors import build_keyed_segments
from tallystar.llm.corpus import read_table
from tallystar.llm.queries import repeated_string_removal
from tallystar.llm.suffix_array import compute_lcp_lengths, sort_suffixes
from tallystar.llm.suffix_dedup import remove_repeated_strings, find_repeats_in_shards
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.invented import collect_by_doc_id, documents, generate_text

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", bytes(range(40))]), min_size=1
)


def assert_matches_brute_force(spark, texts, length, **options):
    docs_df = documents(spark, texts).repartition(3)
    actual = collect_by_doc_id(
        remove_repeated_strings(docs_df, length, **options), "spans", "remainder"
    )
    assert [
        (len(spans), remainder) for spans, remainder in actual
    ] == remove_repeated_substrings(texts, length)


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(1, 120))
def test_suffix_array_is_sorted_and_lcp_lengths_are_correct(data, depth):
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = sort_suffixes(symbols, depth)
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    lcp_lengths = compute_lcp_lengths(
        symbols, suffix_array, np.array([0]), np.array([len(data)]), depth
    )
    assert lcp_lengths[suffix_array].tolist() == [
        len(commonprefix(p)) for p in zip([b"", *prefixes], prefixes)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.lists(st.integers(0, 1), min_size=3, max_size=7)
        )
    ),
    st.integers(1, 4),
)
def test_merges_partition_key_spanning_multiple_shards(segments, shard_size):
    segments = [
        (partition_key, bytes(2 * partition_key + bit for bit in bits))
        for partition_key, bits in sorted(segments)
    ]
    rows = [
        {"route": partition_key, "doc_id": doc_id, "start": 0, "text": text}
        for doc_id, (partition_key, text) in enumerate(segments)
    ]
    shards = (
        rows[offset : offset + shard_size] for offset in range(0, len(rows), shard_size)
    )
    remainders = [dict(enumerate(text)) for _, text in segments]
    for repeats in find_repeats_in_shards(map(pa.RecordBatch.from_pylist, shards), 3):
        for span in pa.table(repeats).to_pylist():
            for offset in range(span["start"], span["end"]):
                remainders[span["doc_id"]].pop(offset, None)
    expected = remove_repeated_substrings([text.decode() for _, text in segments], 3)
    assert [bytes(remainder.values()) for remainder in remainders] == [
        remainder for _, remainder in expected
    ]


def test_substring_dedup_edge_cases(spark):
    passage = generate_text("passage", 40)
    other = generate_text("other", 40)
    texts = [
        f"<{passage[:50]}>",
        f"[{passage[:49]}]",
        f"({passage[:50]})",
        other[:30],
        other[30:60],
        other[:60],
        passage[100:170] * 2,
        "é" * 25 + "è",
        "é" * 25 + "ê",
        None,
        "",
    ]
    assert_matches_brute_force(spark, texts, 50)
    remainders = [remainder for _, remainder in remove_repeated_substrings(texts, 50)]
    assert remainders[2] == b"()" and remainders[8] == b"\xaa"
    assert [remainders[n].decode() for n in (1, 5, 6)] == [texts[n] for n in (1, 5, 6)]


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 10_000), (12, 2), (50, 2), (50, 10_000), (50, None)]
)
def test_deduplicates_texts_with_many_shared_passages(spark, spread, length, crowd):
    rng = random.Random(length)
    passages = [generate_text(seed, rng.randint(2, 20)) for seed in range(30)] + [
        "ab" * 200,
        "\0" * 70,
    ]
    texts = ["".join(rng.choices(passages, k=rng.randint(0, 6))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, length, crowd=crowd)


def test_deduplicates_distinct_segments_sharing_a_hot_key(spark, spread):
    rng = random.Random(0)
    phrase = generate_text("phrase", 9)[:42]
    affixes = ["".join(rng.choices("ab", k=8)) for _ in range(400)]
    texts = [
        prefix + phrase + suffix
        for prefix, suffix in zip(affixes[::2], affixes[1::2], strict=True)
    ]
    assert_matches_brute_force(spark, texts, 50, crowd=20)


def test_boilerplate_and_periodic_text_do_not_cause_key_skew(spark):
    texts = [
        f"{generate_text(n, 9)} {generate_text('footer', 12)} {'ha ' * 400}{generate_text(-n, 9)}"
        for n in range(600)
    ]
    segments_df, _ = build_keyed_segments(documents(spark, texts), 50, crowd=100)
    # Only the repeats within the first document still share a partition key.
    assert (
        max(row["count"] for row in segments_df.groupBy("route").count().collect())
        <= 400
    )


def test_deduplicates_texts_longer_than_a_shard(spark):
    long_text = generate_text("long", 330_000)
    assert_matches_brute_force(
        spark, [long_text, "z" * 2_200_000, f"{long_text[9:]}, {'z' * 60}"], 50
    )


def test_sample_corpus_matches_brute_force(spark, medium):
    texts = collect_by_doc_id(read_table(spark, medium, "documents"), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remainder),
            span_count,
            sha256(remainder).hexdigest(),
        )
        for text, (span_count, remainder) in zip(
            texts, remove_repeated_substrings(texts, 50), strict=True
        )
    ]
    result_df = repeated_string_removal(spark, medium)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )

"""Tests that the vectorized helpers match their reference implementations on arbitrary input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import batches
from tallystar.llm.arrays import Ragged, span_coverage_mask, first_occurrence_indices
from tallystar.llm.hashing import HashFilter, hash_windows, mix64
from tallystar.llm.tiles import Similarity
from tallystar.llm.words import normalize_text, split_normalized_words, split_words
from tests.llm.brute_force import build_shingles, words_of
from tests.llm.invented import make_df, strings

TEXTS = st.lists(
    st.none() | st.text("aAbé😀#\0\x1c\xa0 \t\n\r\v\f", max_size=40), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def firsts(items: list) -> list[int]:
    return [items.index(item) for item in items]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(Ragged.from_bytes(strings(["cut off", *texts])[1:])).hashes
    assert hashes.lengths().tolist() == [len(words_of(text)) for text in texts]
    expected = [word for text in texts for word in words_of(text)]
    assert first_occurrence_indices(hashes.values).tolist() == firsts(expected)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_and_union_sizes_match_brute_force(texts, shingle_size):
    shingle_sets = Similarity(shingle_size).sets(strings(texts))
    expected = [build_shingles(t, shingle_size) for t in texts]
    assert shingle_sets.lengths().tolist() == list(map(len, expected))
    assert len(set(shingle_sets.values)) == len(set().union(*expected))


@HYPOTHESIS_SETTINGS
@given(st.text("ab", max_size=80), st.integers(1, 20))
def test_window_hashes_are_equal_iff_windows_are_equal(text, length):
    windows = [
        text[offset : offset + length] for offset in range(len(text) - length + 1)
    ]
    hashes = hash_windows(np.frombuffer(text.encode(), np.uint8), length)[
        : len(windows)
    ]
    assert first_occurrence_indices(hashes).tolist() == firsts(windows)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10))))
def test_coverage_mask_is_union_of_overlapping_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    expected = {
        offset for start, length in spans for offset in range(start, start + length)
    }
    assert (
        set(np.flatnonzero(span_coverage_mask(30, starts, starts + lengths)))
        == expected
    )


def test_normalized_words_ignore_case_and_punctuation():
    word_hashes = split_normalized_words(
        normalize_text(strings(["«École», WORLD—42!", "école world 42"]))
    ).hashes.values
    assert word_hashes[:3].tolist() == word_hashes[3:].tolist()


def test_rechunking_limits_chunk_size_without_splitting_groups(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 300)
    batch = pa.record_batch({"group": np.arange(100) // 3, "text": ["x" * 34] * 100})
    chunks = list(
        batches.rechunk_batches(
            (batch[offset : offset + 7] for offset in range(0, 100, 7)), whole="group"
        )
    )
    assert pa.concat_batches(chunks) == batch
    assert all(len(chunk) in (3, 6, 9) for chunk in chunks[:-1])


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(2_000))
    members_df = make_df(
        spark, zip(hashes[:1_000].view(np.int64).tolist()), "hash long"
    )
    match_mask = HashFilter.of(members_df, "hash", bits=20).admits(hashes)
    assert match_mask[:1_000].all() and match_mask[1_000:].sum() < 10


def test_filter_on_computed_column_evaluates_udf_once(spark, capsys):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    computed_df = batches.with_computed_columns(
        texts_df, lambda text: {"copy": text}, "copy string", "text"
    )
    computed_df.where("copy != '1'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

"""Word segmentation for names written without spaces.

The unigram model is a table of every word in the corpus. Each distinct name is joined to the few
words that are substrings of it, so the table is never collected or broadcast.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import settle
from tallystar.operators.frames import collect_aggregates

# Longer letter sequences are never treated as a single word.
MAX_WORD_LENGTH = 24
# Each letter makes an out-of-vocabulary word ten times less likely.
_UNKNOWN_LETTER_COST = log(10)


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of each `word` and its count `n`, plus the sum of all counts."""

    counts: DataFrame
    total: int


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the lowercased sequences of consecutive letters from a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def build_lexicon(texts: DataFrame, extra_words: Iterable[str] = ()) -> Lexicon:
    """Count the words in the `text` column, adding one occurrence for each of `extra_words`."""
    extra_text = texts.sparkSession.range(1).select(F.lit(" ".join(extra_words)))
    words = (
        texts.select("text")
        .union(extra_text)
        .select(F.explode(extract_letter_runs("text")).alias("word"))
    )
    counts = settle(words.groupBy("word").agg(F.count("*").alias("n")))
    return Lexicon(
        counts, collect_aggregates(counts, total=F.zeroifnull(F.sum("n"))).total
    )


def segment(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Segment each `name` into `words`. Names must be unique and non-null, and are scanned twice."""
    join_key = F.xxhash64("name").alias("key")
    suffix = F.col("tail")
    suffixes = F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"), 1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length(suffix)), lambda length: F.left(suffix, length)
    )
    candidate_counts = (
        names.select(join_key, F.explode(F.array_distinct(suffixes)).alias("tail"))
        .select("key", F.explode(prefixes).alias("word"))
        .join(lexicon.counts, "word")
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("counts"))
    )
    split_udf = F.udf(
        partial(best_split, total=lexicon.total), "array<string>", useArrow=True
    )
    names_with_counts = names.select("name", join_key).join(
        candidate_counts, "key", "left"
    )
    return names_with_counts.select("name", split_udf("name", "counts").alias("words"))


def best_split(name: str, counts: Mapping[str, int] | None, total: int) -> list[str]:
    """Return the segmentation of `name` with the lowest total `word_cost` (Viterbi algorithm)."""
    cost = partial(word_cost, counts=counts or {}, total=total)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LENGTH), end)
        best.append(min((best[pos][0] + cost(name[pos:end]), pos) for pos in starts))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_cost(word: str, counts: Mapping[str, int], total: int) -> float:
    """Return the negative log probability of a word in a corpus of `total` words."""
    unnormalized_cost = (
        -log(counts[word]) if word in counts else _UNKNOWN_LETTER_COST * len(word)
    )
    return log(total + 2) + unnormalized_cost

"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.llm.corpus import CORPUS_SCHEMAS
from tallystar.operators.frames import create_local_dataframe


def words(seed: object, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with new tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_dataframe(
        spark, rows, StructType.fromDDL(CORPUS_SCHEMAS.get(schema, schema))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns sorted by `doc_id`, as tuples or, for a single column, as plain values."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def strings(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())

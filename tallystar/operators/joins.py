"""Join helpers for large and skewed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import collect_aggregates

# Maximum number of 64-bit words in the `prefilter_by_keys` bitmap (four megabytes).
_SIEVE_WORDS = 1 << 19


def attach(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame with one row per group, using null-safe equality on `keys`.

    Use this rather than a plain join when `per_group` comes straight from a `groupBy`. A plain join
    would reuse that aggregate's partitioning, and adaptive query execution only splits a hot key
    when both sides are shuffled for the join itself, as they are for a null-safe join.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = rows.join(per_group.withColumnsRenamed(aliases), join_condition, how)
    return joined.drop(*aliases.values())


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in `batch`, so a later join does not shuffle all of `table`.

    The batch's keys are broadcast as a bounded-size bitmap of their hashes (a single-hash Bloom
    filter). There are no false negatives, but the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(F.col(key).cast(table.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return table.join(F.broadcast(bitmap), is_bit_set, "semi")


def filter_by_key_range(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the key range of `batch`, so a later join can skip most of its files."""
    min_key, max_key = collect_aggregates(batch, low=F.min(key), high=F.max(key))
    return table.where(F.col(key).between(min_key, max_key))

"""Cluster similar texts that share keys, without materializing candidate pairs as rows.

Texts that share a key are grouped by the minimum id with that key, called the pivot. Each text is
therefore shuffled once per pivot instead of once per candidate pair. The texts in a pivot group are
compared in tiles of bounded size:

1. A small group is a single tile. A larger group is randomly partitioned into small tiles twice,
   with different hashes, which is enough to connect a large cluster of near-duplicates in linear
   time.
2. In those larger groups, each text outside the largest component is then compared with all other
   texts, block by block. Every pair that shares a key is thus either compared or already connected.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import map_chunks, settle, settled
from tallystar.llm.tiles import PairPredicateFactory, link_tiles
from tallystar.operators.components import find_components_from_edges
from tallystar.operators.frames import spread_out
from tallystar.operators.joins import attach

_SMALL_TILE_SIZE = 64


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the texts and bytes per block. A tile holds one or two blocks."""

    texts: int = 512
    text_bytes: int = 2 << 20

    def needed_for(self, is_member: Column) -> Column:
        """Return an aggregate expression for the number of blocks the `is_member` rows need."""
        total_bytes = F.zeroifnull(
            F.sum(F.when(is_member, F.least("bytes", F.lit(self.text_bytes))))
        )
        return F.ceil(
            F.greatest(
                F.count_if(is_member) / self.texts, total_bytes / self.text_bytes
            )
        )


@settled
def around_pivots(postings: DataFrame) -> DataFrame:
    """Group postings by `pivot` (the minimum id for each key) and `id`, collecting their `keys`.

    `postings` has `id` and `key` columns and may contain duplicates. Keys with only one distinct id
    are dropped.
    """
    id_ranges = postings.groupBy("key").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    pivots = settle(id_ranges.where(F.col("pivot") < F.col("last")).drop("last"))
    grouped = postings.join(pivots, "key").groupBy("pivot", "id")
    return grouped.agg(F.collect_set("key").alias("keys"))


@settled
def linked_classes(
    groups: DataFrame, texts: DataFrame, judge: PairPredicateFactory, block: BlockSize
) -> DataFrame:
    """Return `id` and `leader`, the minimum id in its connected component, for each non-leader id.

    Edges are the pairs that share a key and pass the `judge` predicate. `groups` is the output of
    `around_pivots`, and `texts` must have exactly one row per id, with the `text` to compare.
    """

    def find_components(tiled: DataFrame) -> DataFrame:
        rows = tiled.select("tile", "probe", "posted", "class_id", "keys", "text")
        sorted_rows = spread_out(rows, "tile").sortWithinPartitions(
            "tile", F.desc("probe")
        )
        link_fn = partial(link_tiles, judge=judge)
        edges = map_chunks(sorted_rows, link_fn, "id long, leader long", whole="tile")
        return find_components_from_edges(settle(edges.distinct()))

    members = settle(
        groups.join(texts, "id").withColumn("bytes", F.octet_length("text"))
    )
    n_tiles = replace(block, texts=min(block.texts, _SMALL_TILE_SIZE)).needed_for(
        F.lit(True)
    )
    large_groups = settle(
        members.groupBy("pivot").agg(n_tiles.alias("blocks")).where(F.col("blocks") > 1)
    )
    leaders = find_components(
        _assign_random_blocks(
            members.join(large_groups, "pivot", "left").fillna({"blocks": 1})
        )
    )
    if large_groups.isEmpty():
        return leaders
    labeled = members.join(large_groups, "pivot", "left_semi").join(
        leaders, "id", "left"
    )
    labeled = settle(labeled.withColumn("class_id", F.coalesce("leader", "id")))
    return compose_links(leaders, find_components(_build_block_pairs(labeled, block)))


def compose_links(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two id-to-leader mappings, where `later` links the leaders of `earlier`."""
    leader_mapping = later.select(
        F.col("id").alias("leader"), F.col("leader").alias("final")
    )
    joined = earlier.join(leader_mapping, "leader", "left")
    return joined.select(
        "id", F.coalesce("final", "leader").alias("leader")
    ).unionByName(later)


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into `blocks` blocks, twice if there is more than one."""
    rounds = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    block_id = F.pmod(F.xxhash64("id", "pivot", "deal"), "blocks")
    return members.withColumn("deal", F.explode(rounds)).withColumns(
        {
            "tile": F.xxhash64("pivot", "deal", block_id),
            "probe": F.lit(True),
            "posted": F.lit(True),
            "class_id": F.col("id"),
        }
    )


def _build_block_pairs(members: DataFrame, block: BlockSize) -> DataFrame:
    """Split each group into blocks and assign block pairs to tiles.

    Blocks of texts outside the largest component are numbered first, and each of them is paired
    with itself and every later block.
    """
    largest_components = (
        members.groupBy("pivot", "class_id")
        .count()
        .groupBy("pivot")
        .agg(F.max(F.struct("count", "class_id")).class_id.alias("biggest"))
    )
    in_largest = F.col("class_id") == F.col("biggest")
    block_counts = (
        attach(members, largest_components, ["pivot"])
        .groupBy("pivot", "biggest")
        .agg(
            block.needed_for(~in_largest).alias("outer"),
            block.needed_for(in_largest).alias("inner"),
        )
    )
    n_outer, n_inner, own, other = map(F.col, ("outer", "inner", "own", "other"))
    row_hash = F.xxhash64("id", "pivot")
    own_block = F.when(in_largest, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.join(settle(block_counts.where(n_outer > 0)), "pivot")
        .select("*", own_block.alias("own"), F.explode(other_blocks).alias("other"))
        .withColumns(
            {
                "tile": F.xxhash64(
                    "pivot", F.least(own, other), F.greatest(own, other)
                ),
                "probe": own <= other,
                "posted": own >= other,
            }
        )
    )

"""Mix sources by target weight into shards that are each a representative sample of the mix.

A source's documents are hashed into blocks, and every epoch draws those blocks in a new
permutation. The source's target determines its exact number of draws. A binary tree over the shards
splits these quotas by multivariate hypergeometric sampling, which distributes the draws as a global
shuffle would. Each shard then only has to shuffle its own documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.llm.frames import broadcast_if_small, materialize, word_count
from tallyard.llm.kernels.arrays import segment_ids, concat_ranges
from tallyard.plans.joins import MAX_BROADCAST_BYTES, lookup_join
from tallyard.plans.ordering import with_running_totals

# The tree holds a count per source, so sources must have low cardinality (not hosts, for example).
MAX_SOURCES = 100_000
_DRAW_BYTES = 64
_SOURCES_SCHEMA = """source string, number long, source_size long, target double, blocks long,
    whole_epochs int, rest double, strides array<long>, shifts array<long>"""


@dataclass(frozen=True)
class CorpusStats:
    """Word counts per document and per source."""

    sizes: DataFrame
    source_sizes: dict[str | None, int]


@dataclass(frozen=True)
class MixPlan:
    """The draws allocated to each source and the shard assigned to each draw."""

    sources: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def sample(self, documents: DataFrame) -> DataFrame:
        """Sample the documents this plan was computed for, shuffled within shards.

        Each row has ``shard``, ``epoch`` and a ``document`` struct of the unchanged input columns.
        """
        keyed_df = documents.select(
            *_document_key_columns(), struct("*").alias("document")
        )
        sort_key = xxhash64(lit(self.seed), "key", "epoch")
        sharded_df = self._placed(keyed_df).repartitionById(self.shards, "shard")
        return sharded_df.sortWithinPartitions("shard", sort_key).select(
            "shard", "epoch", "document"
        )

    def usage(self, stats: CorpusStats) -> DataFrame:
        """Report how each input row is used in the mix.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.
        """
        assigned_df = self._placed(stats.sizes.select("source", "key").distinct())
        shards = sort_array(collect_list("shard")).alias("shards")
        doc_shards_df = assigned_df.groupBy("source", "key").agg(shards)
        usage_df = lookup_join(stats.sizes, doc_shards_df, ["source", "key"], "left")
        usage_df = lookup_join(usage_df, self.sources, ["source"])
        shards = coalesce("shards", array()).alias("shards")
        sampled_words = (col("size") * F.size(shards)).alias("taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, shards
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Return one row per draw of each document, with its ``epoch`` and ``shard``."""
        in_partial_epoch = coalesce(
            _epoch_position(col("whole_epochs")) <= col("last_turn"), lit(False)
        )
        num_epochs = col("whole_epochs") + in_partial_epoch.cast("int")
        epochs = posexplode(array_repeat(lit(0), num_epochs)).alias("epoch", "unused")
        exploded_df = lookup_join(df, self.sources, ["source"]).select("*", epochs)
        draw = col("epoch") * col("blocks") + _epoch_position(col("epoch"))["position"]
        return lookup_join(
            exploded_df.withColumn("draw", draw), self.draws, ["number", "draw"]
        )


def compute_corpus_stats(documents: DataFrame) -> CorpusStats:
    """Count words per document and per ``source``, splitting on ASCII whitespace.

    A null text has zero words, and a null source is treated like any other source.
    """
    sizes_df = documents.select(
        "doc_id", *_document_key_columns(), word_count("text").alias("size")
    )
    sizes_df = materialize(sizes_df, "census")
    totals = (
        sizes_df.groupBy("source").sum("size").orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"Group the documents into at most {MAX_SOURCES} sources.")
    return CorpusStats(sizes_df, dict(totals))


def allocate_source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total_words: int,
    max_epochs: int,
) -> dict[str | None, Fraction]:
    """Split ``total_words`` by weight, redistributing any excess over a source's ``max_epochs``."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            remaining_words * shares[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def plan_mix(
    stats: CorpusStats,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 2**15,
    shard_words: int = 2**22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words, defaulting to the size of the corpus.

    Documents are sampled whole and at most ``max_epochs`` times. Within a source, their sample
    counts differ by at most one. A source misses its target by at most half a document. Rows with
    the same id, source and text are sampled together as one document. A source without weight or
    words contributes nothing, and an empty table produces an empty mix. The result is deterministic
    for the same rows and seed, regardless of partitioning.
    """
    spark = stats.sizes.sparkSession
    sizes = stats.source_sizes
    total = sum(sizes.values()) if total_words is None else total_words
    targets = allocate_source_targets(sizes, weights, total, max_epochs)
    source_rows = []
    for source_id, (source, size) in enumerate(sizes.items()):
        num_blocks, (whole_epochs, remainder) = size // block_words + 1, divmod(
            targets[source], max(size, 1)
        )
        allocation = (
            size,
            float(targets[source]),
            num_blocks,
            whole_epochs,
            float(remainder),
        )
        source_rows.append(
            (
                source,
                source_id,
                *allocation,
                *_permutations(num_blocks, whole_epochs + 1, seed, source_id),
            )
        )
    sources_df = (
        spark.createDataFrame(source_rows, _SOURCES_SCHEMA)
        .withColumn("seed", lit(seed))
        .coalesce(1)
    )

    cutoffs_df = _find_epoch_cutoffs(
        lookup_join(stats.sizes, broadcast_if_small(sources_df), ["source"])
    )
    sources_df = materialize(
        sources_df.join(cutoffs_df, "number", "left").repartition(1), "mix-sources"
    )
    quota = expr("whole_epochs * blocks + zeroifnull(last_turn.position + 1)")
    quotas = np.array(
        [row[1] for row in sorted(sources_df.select("number", quota).collect())], int
    )

    num_shards = max(1, math.ceil(sum(targets.values()) / shard_words))
    draws_df = _assign_draws_to_shards(
        spark.range(num_shards), quotas, num_shards, seed
    )
    join_hint = (
        "broadcast" if quotas.sum() * _DRAW_BYTES <= MAX_BROADCAST_BYTES else "merge"
    )
    return MixPlan(
        broadcast_if_small(sources_df), draws_df.hint(join_hint), num_shards, seed
    )


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Walk the tree down to ``shard`` and return its first draw and draw count for each source.

    Each node's sample is seeded by its position in the tree, so all tasks compute the same split.
    """
    total = int(quotas.sum())
    first_draws = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        rng = np.random.default_rng([seed, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            first_draws = first_draws + left_quotas
            low = middle
    return first_draws, quotas


def _document_key_columns() -> list[Column]:
    return [col("source").cast("string"), xxhash64("doc_id", "text").alias("key")]


def _permutations(
    num_blocks: int, num_epochs: int, seed: int, source_id: int
) -> tuple[list[int], list[int]]:
    """Pick a stride and shift per epoch. Strides coprime to ``num_blocks`` visit each block once."""
    rng = np.random.default_rng([seed, source_id])
    strides = []
    while len(strides) < num_epochs:
        if math.gcd(stride := int(rng.integers(num_blocks)), num_blocks) == 1:
            strides.append(stride)
    return strides, rng.integers(num_blocks, size=num_epochs).tolist()


def _epoch_position(epoch: Column) -> Column:
    """Return a document's sort key in an epoch: block position, then order within the block."""
    doc_hash = xxhash64("seed", "key")
    permuted = pmod(doc_hash, "blocks") * col("strides")[epoch] + col("shifts")[epoch]
    return struct(pmod(permuted, "blocks").alias("position"), doc_hash.alias("place"))


def _find_epoch_cutoffs(sizes_df: DataFrame) -> DataFrame:
    """Find each source's partial-epoch cutoff: the last document that more than half fits."""
    position = _epoch_position(col("whole_epochs")).alias("turn")
    positions_df = (
        sizes_df.filter("rest > 0")
        .groupBy("number", "rest", position)
        .agg(F.sum("size").alias("size"))
    )
    cumulative_df = with_running_totals(
        positions_df, [col("turn")], {"so_far": col("size")}, ["number"]
    )
    selected_df = cumulative_df.filter("so_far - size / 2 < rest")
    return selected_df.groupBy("number").agg(F.max("turn").alias("last_turn"))


def _assign_draws_to_shards(
    shard_ids: DataFrame, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    def generate_draws(batches):
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            first_draws, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
            shard_column = np.full(counts.sum(), shard, np.int32)
            columns = {
                "number": segment_ids(counts),
                "draw": concat_ranges(first_draws, counts),
                "shard": shard_column,
            }
            yield pa.record_batch(columns)

    return shard_ids.mapInArrow(generate_draws, "number long, draw long, shard int")

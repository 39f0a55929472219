"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Given a sparse matrix with a row per distinct text and a column per n-gram, the pairwise overlaps are
its product with its transpose. This is computed in blocks, and only where set sizes allow a match:

1. Row blocks and column blocks exchange packed counts, which rank the columns by rarity.
2. Columns that occur in only one row cannot add to an overlap and are pruned, as are rows left with
   too few columns for their size.
3. The remaining rows are grouped into tiles of bounded size. Two tiles are multiplied only if their
   set sizes are close enough (length filter) and they share one of the rare columns that any
   similar pair must share (prefix filter).
4. Each product accumulates exact overlaps, discards pairs below the minimum overlap for their sizes,
   and emits a spanning forest with a link count per row instead of the matching pairs.

A cluster of near-duplicates can span any number of tiles. Its rows are first compared with one
representative row, the hub. Rows similar to the hub are already connected, so comparisons between
their tiles are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    ifnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.llm.components import find_connected_components
from tallyard.llm.frames import (
    Materializer,
    broadcast_if_small,
    quoted_column,
    scratch_tables,
    unique_column_name,
    materialize,
)
from tallyard.llm.kernels.incidence import (
    count_cells,
    grade_cells,
    find_local_roots,
    prefix_filter_rows,
    find_similar_pairs,
)
from tallyard.plans.joins import lookup_join, union_by_name

# Identifies a distinct text. Sorts by the text's smallest doc_id, nulls last.
_NODE_TYPE = "struct<nameless: boolean, doc_id: long, digest: binary>"
_CELL_BYTES = 512
_BLOCKING_KEYS = ["lead", "hub"]


@dataclass(frozen=True)
class BlockingSettings:
    """Limits on how much data a task holds in memory. They do not change the result.

    A task needs memory of about ten times the size of a row block's text.
    """

    min_block_bytes: int = 2**22
    max_block_bytes: int = 2**28
    tile_rows: int = 512
    tile_entries: int = 2**18

    def blocks(self, text_bytes: int) -> int:
        """Return the number of row blocks, which is also the number of column blocks.

        Every row block sends a cell to every column block. Block size grows with the square root of
        the corpus size, so that each cell has enough n-grams to justify the per-row shuffle overhead.
        """
        target_bytes = max(math.isqrt(_CELL_BYTES * text_bytes), self.min_block_bytes)
        return text_bytes // min(target_bytes, self.max_block_bytes) + 1


def find_similarity_groups(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    blocking: BlockingSettings = BlockingSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for every row.

    A document's shingles are its distinct runs of ``n`` words, or all its words if it has fewer.
    Words are split on ASCII whitespace, A to Z are lower-cased, and shingles are compared by 64-bit
    hash. Two rows are linked if their Jaccard similarity is at least ``threshold``, which includes
    duplicate rows. ``component_id`` is the smallest integer ``doc_id`` in the connected component,
    with nulls ordered last. A text that is null or has no words is never linked. Other columns are
    ignored, and an empty input returns no rows.

    Counting links requires comparing all near-duplicates pairwise. Without ``count_links`` the
    components are the same, but the cost of a large group is linear in its size.
    """
    texts = _cluster_texts(documents, n, threshold, blocking, count_links)
    members = documents.select(
        col("doc_id").cast("long"), _text_digest().alias("digest")
    )
    has_words = col("size") > 0
    component_id = when(has_words, coalesce("root", "node")["doc_id"]).otherwise(
        col("doc_id")
    )
    n_links = when(has_words, col("copies") - 1 + zeroifnull("links")).otherwise(0)
    groups = (
        lookup_join(members, texts.select("*", "node.digest"), ["digest"])
        .select("doc_id", "size", component_id, n_links)
        .toDF("doc_id", "n_shingles", "component_id", "n_links")
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similarity_groups` group, unchanged.

    Ties are broken by text digest and then by the other columns. Documents without words belong to
    no group and are kept, but rows with the same id and text are always deduplicated.
    """
    texts = _cluster_texts(documents, n, threshold, blocking, count_links=False)
    node_col, is_root_col, row_number_col = (
        unique_column_name(documents, name) for name in ("node", "leads", "place")
    )
    roots = (
        texts.filter("root IS NULL")
        .select("node", lit(True))
        .toDF(node_col, is_root_col)
    )

    tiebreakers = [
        quoted_column(name).cast("string") for name in documents.drop("text").columns
    ]
    return (
        documents.withColumn(
            node_col, _node_key(col("doc_id").cast("long"), _text_digest())
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(node_col).orderBy(*tiebreakers)),
        )
        .filter(col(row_number_col) == 1)
        .join(roots, node_col, "left")
        .filter(col(is_root_col) | col("text").isNull() | ~col("text").rlike(r"\S"))
        .drop(node_col, is_root_col, row_number_col)
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _node_key(doc_id: Column, digest: Column) -> Column:
    return struct(doc_id.isNull(), doc_id, digest).cast(_NODE_TYPE)


def _cluster_texts(
    documents: DataFrame,
    n: int,
    threshold: float,
    blocking: BlockingSettings,
    count_links: bool,
) -> DataFrame:
    """Return ``node``, ``copies``, ``size`` and nullable ``links`` and ``root`` per distinct text."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "An n-gram needs a word, and the threshold must lie above 0, up to 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with scratch_tables(documents.sparkSession, "jaccard") as materializer:
        texts = materializer(_deduplicate_texts(documents))
        blocks = blocking.blocks(texts.agg(F.sum(col("bytes") + 64)).first()[0] or 0)
        rows = materializer(
            _build_matrix_rows(documents, texts, n, exact_threshold, blocks)
        )

        candidates = rows.filter("prefix > 0").withColumn(
            "hub", lit(None).cast(_NODE_TYPE)
        )
        if not count_links:
            candidates = _assign_hubs(
                candidates, exact_threshold, blocking, materializer
            )
        tiles = materializer(
            _build_tiles(
                candidates, _find_skewed_keys(candidates, blocking, materializer)
            )
        )
        forest = materializer(
            _multiplied(
                tiles, _candidate_tile_pairs(tiles, exact_threshold), exact_threshold
            )
        )

        roots = find_connected_components(forest.select("node", "root"), materializer)
        node_stats = union_by_name(
            [rows.select("node", "copies", "size"), forest.drop("root"), roots]
        )
        sums = [F.sum(name).alias(name) for name in ("copies", "size", "links")]
        return materialize(
            node_stats.groupBy("node").agg(*sums, F.min("root").alias("root")), "groups"
        )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy(_text_digest().alias("digest"))
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            count("*").alias("copies"),
            F.max(zeroifnull(octet_length("text"))).alias("bytes"),
        )
        .select(
            _node_key(col("doc_id"), col("digest")).alias("node"), "copies", "bytes"
        )
    )


def _build_matrix_rows(
    documents: DataFrame, texts: DataFrame, n: int, threshold: Fraction, blocks: int
) -> DataFrame:
    """Compute each distinct text's size and shared columns. Both passes reuse one shuffle of the texts."""

    def group_by_row_block(rows: DataFrame, output_col: str) -> DataFrame:
        row_block = pmod(xxhash64("digest"), lit(blocks)).alias("row_block")
        return rows.groupBy(row_block).agg(
            sort_array(collect_set(struct("*"))).alias(output_col)
        )

    def count_ngrams(batches):
        for batch in batches:
            for block_id, block in zip(batch["row_block"], batch["texts"]):
                cells = count_cells(block.values.field("text"), n, blocks)
                row_block_ids = pa.repeat(block_id, len(cells["slots"]))
                yield pa.record_batch({"row_block": row_block_ids, **cells})

    def apply_prefix_filter(batches):
        for batch in batches:
            for block, block_nodes, block_grades in zip(
                batch["texts"], batch["names"], batch["answers"]
            ):
                grades = b"".join(cell["grades"] for cell in block_grades.as_py() or [])
                rows = prefix_filter_rows(
                    block.values.field("text"), grades, n, blocks, threshold
                )
                node_columns = {
                    name: block_nodes.values.field(name) for name in ("node", "copies")
                }
                yield pa.record_batch(node_columns | rows)

    keyed_texts = documents.select(
        _text_digest().alias("digest"), ifnull("text", lit("")).alias("text")
    )
    row_blocks = group_by_row_block(keyed_texts, "texts")
    cell_key_schema = "row_block long, column_block long"
    grades_by_block = (
        row_blocks.mapInArrow(
            count_ngrams, f"{cell_key_schema}, slots binary, counts binary"
        )
        .groupBy("column_block")
        .applyInArrow(grade_cells, f"{cell_key_schema}, grades binary")
        .repartition("row_block")
        .groupBy("row_block")
        .agg(
            sort_array(collect_list(struct("column_block", "grades"))).alias("answers")
        )
    )
    nodes_by_block = group_by_row_block(
        texts.select("node.digest", "node", "copies"), "names"
    )
    for build_side in (nodes_by_block, grades_by_block):
        row_blocks = row_blocks.join(
            build_side.hint("shuffle_hash"), "row_block", "left"
        )
    return row_blocks.mapInArrow(
        apply_prefix_filter,
        f"node {_NODE_TYPE}, copies long, size long, prefix int, lead long, columns array<long>",
    )


def _find_skewed_keys(
    rows: DataFrame, blocking: BlockingSettings, materializer: Materializer
) -> DataFrame:
    """Return the blocking keys whose rows need more than one tile, with the count in ``tiles``."""
    tiles_needed = greatest(
        count("*") / blocking.tile_rows, F.sum("size") / blocking.tile_entries
    )
    tile_counts = rows.groupBy(*_BLOCKING_KEYS).agg(ceil(tiles_needed).alias("tiles"))
    return broadcast_if_small(materializer(tile_counts.filter("tiles > 1")))


def _assign_hubs(
    rows: DataFrame,
    threshold: Fraction,
    blocking: BlockingSettings,
    materializer: Materializer,
) -> DataFrame:
    """Set ``hub`` on the rows of a skewed lead column that are similar to that column's hub.

    A column's hub is the most representative row containing it: the one with the fewest rarer n-grams.
    """
    skewed_keys = _find_skewed_keys(rows, blocking, materializer)
    if skewed_keys.isEmpty():
        return rows
    lead_rank = col("size") - size("columns") + array_position("columns", col("lead"))
    hub_candidates = rows.withColumn("bid", struct(lead_rank, "node")).withColumn(
        "lead", explode(_prefix_columns())
    )
    hub_nodes = (
        lookup_join(hub_candidates, skewed_keys, ["lead"], "semi")
        .groupBy("lead")
        .agg(F.min("bid")["node"])
    )
    node_details = rows.select(
        "node", struct("node", "size", "columns").alias("typical")
    )
    hubs = materializer(
        hub_nodes.toDF("lead", "node").join(node_details, "node").drop("node")
    )

    numerator, denominator = threshold.as_integer_ratio()
    overlap = size(array_intersect("columns", "typical.columns")).cast("long")
    is_similar = (
        overlap * (numerator + denominator)
        >= (col("size") + col("typical.size")) * numerator
    )
    with_hubs = lookup_join(rows, broadcast_if_small(hubs), ["lead"], "left")
    return materializer(
        with_hubs.withColumn("hub", when(is_similar, col("typical.node"))).drop(
            "typical"
        )
    )


def _prefix_columns() -> Column:
    return F.slice("columns", 1, "prefix")


def _build_tiles(rows: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Group rows into tiles, salting skewed keys.

    Rows with the same lead column are already candidate pairs, so they share tiles.
    """
    tile_number = xxhash64("lead", pmod(F.hash("node"), "tiles")).alias("number")
    return (
        lookup_join(rows, skewed_keys, _BLOCKING_KEYS, "left")
        .withColumn("tile", struct("hub", tile_number))
        .repartition("tile")
        .groupBy("tile")
        .agg(
            collect_list(struct("node", "copies", "size", "columns")).alias("rows"),
            array_distinct(flatten(collect_list(_prefix_columns()))).alias("rare"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def _candidate_tile_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the off-diagonal tile pairs that pass the prefix and length filters.

    Tiles with the same hub share a ``side`` key, and every other tile has its own. The join pairs
    sides before expanding them to tiles, so pairs within a side are never generated.
    """
    side_key = struct("tile.hub", when(col("tile.hub").isNull(), col("tile.number")))
    prefix_index = tiles.select(
        explode("rare"), side_key, "tile", "smallest", "largest"
    )
    left = prefix_index.toDF("column", "side", "tile", "smallest", "largest")
    right = prefix_index.toDF(
        "column", "other_side", "other_tile", "other_smallest", "other_largest"
    )
    side_pairs = left.join(right.select("column", "other_side").distinct(), "column")

    numerator, denominator = threshold.as_integer_ratio()
    return (
        side_pairs.filter("side < other_side")
        .join(right, ["column", "other_side"])
        .filter(col("largest") * denominator >= col("other_smallest") * numerator)
        .filter(col("other_largest") * denominator >= col("smallest") * numerator)
        .select("tile", "other_tile")
        .distinct()
    )


def _multiplied(tiles: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, a reachable ``root`` and ``links`` for each linked text in each tile product."""
    tile_rows = tiles.select("tile", "rows")
    pairs = lookup_join(pairs, tile_rows, ["tile"])
    pairs = lookup_join(
        pairs, tile_rows.toDF("other_tile", "other_rows"), ["other_tile"]
    )
    diagonal = tile_rows.filter("tile.hub IS NULL AND size(rows) > 1")

    def multiply_tiles(batches):
        for batch in batches:
            tile_pairs = zip(batch["rows"], batch["other_rows"])
            edge_batches = [
                _compute_spanning_edges(left.values, right.values, threshold)
                for left, right in tile_pairs
            ]
            yield pa.concat_batches(edge_batches)

    operands = union_by_name([diagonal, pairs]).select("rows", "other_rows")
    hub_edges = tiles.select(
        explode("rows.node").alias("node"), col("tile.hub").alias("root")
    )
    edges = operands.mapInArrow(
        multiply_tiles, f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    )
    return union_by_name([edges, hub_edges.dropna()])


def _compute_spanning_edges(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Compute spanning edges and link counts for two tiles, or within ``left`` if ``right`` is None."""
    sides = [left, left if right is None else right]
    adjacency = find_similar_pairs(*sides, threshold)
    left_copies, right_copies = (side.field("copies").to_numpy() for side in sides)
    if right is None:
        # A row is similar to itself, even if pruning left too few columns to reach the threshold.
        np.fill_diagonal(adjacency, True)
        link_counts = adjacency @ right_copies - left_copies
    else:
        link_counts = np.append(adjacency @ right_copies, left_copies @ adjacency)
    linked_indices = np.flatnonzero(link_counts)
    nodes = pa.concat_arrays([side.field("node") for side in sides])
    roots = nodes.take(find_local_roots(adjacency)[linked_indices])
    return pa.record_batch(
        {
            "node": nodes.take(linked_indices),
            "root": roots,
            "links": link_counts[linked_indices],
        }
    )

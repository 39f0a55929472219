"""Block operations on the sparse incidence matrix of texts (rows) by n-grams (columns)."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import (
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    to_list_array,
)
from tallyard.llm.kernels.words import PhraseHashes, Words, chunk_texts

# Each column block counts its n-grams in 2**_SLOT_BITS hash slots. Collisions only inflate document
# frequencies, which can cost time but never drops a matching pair.
_SLOT_BITS = 26
_PANEL_COLUMNS = 512
# Columns that contribute to more than this fraction of the product use dense multiplication.
_DENSITY_THRESHOLD = 1 / 512


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct ``n``-word shingle hashes. Shorter texts are hashed whole."""
    shingles = []
    for chunk in chunk_texts(texts):
        words = Words.of(texts[chunk], lower=True)
        starts, widths, counts = words.windows(n)
        hashes = PhraseHashes(words.hashes()).of(starts, widths)
        for row in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            row.sort()
            shingles.append(np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]))
    return shingles


def count_cells(texts: pa.Array, n: int, column_blocks: int) -> dict[str, pa.Array]:
    """Return a row block's slots and document frequencies (capped at 255) per column block."""
    slots, counts = np.unique(
        _hashes_to_slots(shingle_sets(texts, n), column_blocks), return_counts=True
    )
    counts = np.minimum(counts, 255).astype(np.uint8)
    starts, lengths = find_runs(slots >> _SLOT_BITS)
    cells = [slice(start, start + length) for start, length in zip(starts, lengths)]
    return {
        "column_block": pa.array(slots[starts] >> _SLOT_BITS),
        "slots": pa.array(
            [_delta_encode(slots[cell] % 2**_SLOT_BITS) for cell in cells], pa.binary()
        ),
        "counts": pa.array([counts[cell].tobytes() for cell in cells], pa.binary()),
    }


def grade_cells(cells: pa.Table) -> pa.Table:
    """Grade each slot in a column block's cells with one byte: ceil(log2(document frequency))."""
    slots = [_delta_decode(cell.as_buffer()) for cell in cells["slots"]]
    counts = np.frombuffer(b"".join(cells["counts"].to_pylist()), np.uint8)
    all_slots = np.concatenate(slots)
    order = np.argsort(all_slots)
    starts, lengths = find_runs(all_slots[order])
    totals = np.add.reduceat(counts[order], starts, dtype=np.float32)
    grades = np.empty(len(order), np.uint8)
    grades[order] = np.repeat(np.frexp(totals - 1)[1].astype(np.uint8), lengths)
    cell_grades = np.split(grades, lengths_to_offsets([*map(len, slots)])[1:-1])
    cell_grades = pa.array([values.tobytes() for values in cell_grades], pa.binary())
    return cells.select(["row_block", "column_block"]).append_column(
        "grades", cell_grades
    )


def prefix_filter_rows(
    texts: pa.Array, grades: bytes, n: int, column_blocks: int, threshold: Fraction
) -> dict[str, pa.Array]:
    """Return each text's ``size`` and, if it can have a match, its shared ``columns``, rarest first.

    A match must share at least ``threshold`` of the text's n-grams, and so one of the first
    ``prefix`` columns. ``lead`` is one of those, chosen so that near-duplicates usually share it.
    """
    shingles = shingle_sets(texts, n)
    sizes = np.array([*map(len, shingles)], np.int64)
    offsets = lengths_to_offsets(sizes)
    slot_indices = np.unique(
        _hashes_to_slots(shingles, column_blocks), return_inverse=True
    )[1]
    shingle_grades = np.frombuffer(grades, np.uint8)[slot_indices]
    n_shared = np.diff(lengths_to_offsets(shingle_grades > 0)[offsets])
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix = np.maximum(n_shared - min_overlap + 1, 0)

    columns = [np.zeros(0, np.int64)]
    lead = np.zeros(len(shingles), np.int64)
    for row in np.flatnonzero(prefix):
        row_grades = shingle_grades[offsets[row] : offsets[row + 1]]
        order = np.argsort(row_grades, kind="stable")[-n_shared[row] :]
        columns.append(shingles[row][order].view(np.int64))
        lead[row] = columns[-1][row_grades[order[: prefix[row]]].argmax()]
    return {
        "size": pa.array(sizes),
        "prefix": pa.array(prefix, pa.int32()),
        "lead": pa.array(lead),
        "columns": to_list_array(
            lengths_to_offsets(n_shared * (prefix > 0)), np.concatenate(columns)
        ),
    }


def find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of row pairs from two tiles whose Jaccard similarity reaches ``threshold``."""
    sizes = left.field("size").to_numpy()[:, None] + right.field("size").to_numpy()
    min_overlap = -(
        -sizes * threshold.numerator // (threshold.numerator + threshold.denominator)
    )
    return count_overlaps(left.field("columns"), right.field("columns")) >= min_overlap


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices, one column panel at a time."""
    lhs, rhs = _CSCMatrix(left), _CSCMatrix(right)
    _, lhs_cols, rhs_cols = np.intersect1d(
        lhs.names, rhs.names, True, return_indices=True
    )
    product = np.zeros((len(left), len(right)), np.int64)
    is_dense = (
        lhs.heights[lhs_cols] * rhs.heights[rhs_cols]
        > _DENSITY_THRESHOLD * product.size
    )

    for panel in _split_into_panels(is_dense):
        product += (lhs.dense(lhs_cols[panel]).T @ rhs.dense(rhs_cols[panel])).astype(
            np.int64
        )
    for panel in _split_into_panels(~is_dense):
        matched_cols = np.repeat(rhs_cols[panel], lhs.heights[lhs_cols[panel]])
        rows = np.repeat(lhs.rows(lhs_cols[panel]), rhs.heights[matched_cols])
        np.add.at(product.ravel(), rows * len(right) + rhs.rows(matched_cols), 1)
    return product


def find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the lowest node index in its connected component."""
    n_rows = len(adjacency)
    roots = np.arange(sum(adjacency.shape), dtype=np.int32)
    while True:
        row_min = np.where(adjacency, roots[n_rows:], len(roots)).min(axis=1)
        column_min = np.where(adjacency, roots[:n_rows, None], len(roots)).min(axis=0)
        new_roots = np.minimum(roots, np.concatenate([row_min, column_min]))
        if np.array_equal(new_roots, roots):
            return roots
        np.minimum.at(new_roots, roots, new_roots)
        roots = new_roots[new_roots]


class _CSCMatrix:
    """A binary matrix in compressed sparse column format, built from per-row column lists."""

    def __init__(self, matrix: pa.ListArray):
        entries = matrix.flatten().to_numpy()
        order = np.argsort(entries)
        self._starts, self.heights = find_runs(entries[order])
        self._rows = segment_ids(list_lengths(matrix))[order]
        self._row_count = len(matrix)
        self.names = entries[order[self._starts]]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(columns), self._row_count), np.float32)
        panel[segment_ids(self.heights[columns]), self.rows(columns)] = 1
        return panel


def _split_into_panels(mask: np.ndarray) -> list[np.ndarray]:
    columns = np.flatnonzero(mask)
    return [
        columns[i : i + _PANEL_COLUMNS] for i in range(0, len(columns), _PANEL_COLUMNS)
    ]


def _hashes_to_slots(shingles: list[np.ndarray], column_blocks: int) -> np.ndarray:
    return (np.concatenate(shingles) % np.uint64(column_blocks << _SLOT_BITS)).view(
        np.int64
    )


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode into byte planes. The high planes are zeros, which compress well in a shuffle."""
    return (
        np.diff(sorted_values, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _delta_decode(encoded: pa.Buffer) -> np.ndarray:
    deltas = np.frombuffer(encoded, np.uint8).reshape(4, -1).T.copy().view("<u4")
    return deltas.cumsum(dtype=np.int32)

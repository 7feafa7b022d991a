"""Order MinHash sketches of shingle sequences, and LCS alignment to verify candidate matches.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019), and Hyyrö,
"Bit-parallel LCS-length computation revisited" (2004).
"""

import numpy as np

from tillbook.llm.words import (
    POSITION_MASK,
    RaggedArray,
    mix_hashes,
    hash_multipliers,
    ranks_with_positions,
    extend_rolling_hashes,
)

_STRIP_COLUMNS = 512
_MATRIX_COLUMNS = 4096


def label_occurrences(shingles: RaggedArray) -> RaggedArray:
    """Hash each shingle with its occurrence index, making it unique within its document."""
    keys = extend_rolling_hashes(mix_hashes(shingles.owners), shingles.values)
    order = np.argsort(keys, kind="stable")
    ranks = np.arange(len(keys))
    is_first = np.append(True, np.diff(keys[order]) != 0)[: len(keys)]
    occurrence_indices = np.empty(len(keys), np.uint64)
    occurrence_indices[order] = ranks - np.maximum.accumulate(ranks * is_first)
    return RaggedArray(
        mix_hashes(extend_rolling_hashes(occurrence_indices, shingles.values)),
        shingles.offsets,
    )


def compute_order_minhash(
    shingles: RaggedArray, sketches: int, sketch_size: int
) -> np.ndarray:
    """Compute one Order MinHash sketch per document and hash function.

    Each sketch hashes the `sketch_size` lowest-ranked labelled shingles in document order. Every
    document must have at least one shingle.
    """
    labelled = label_occurrences(shingles).values
    columns = []
    for multiplier in hash_multipliers(sketches):
        ranks = ranks_with_positions(labelled, multiplier)
        min_positions = []
        for _ in range(sketch_size):
            min_positions.append(
                np.minimum.reduceat(ranks, shingles.offsets[:-1]) & POSITION_MASK
            )
            ranks[min_positions[-1]] |= ~POSITION_MASK
        sketch = np.full(len(shingles.sizes), multiplier)
        for positions in np.sort(min_positions, axis=0):
            sketch = extend_rolling_hashes(sketch, labelled[positions])
        columns.append(sketch)
    return np.column_stack(columns)


def min_required_matches(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the smallest match count m such that m / (size + other size - m) >= `threshold`."""
    return np.ceil((sizes + other_sizes) * threshold / (1 + threshold) - 1e-9).astype(
        np.int64
    )


def can_align(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether two sequences have an alignment with at least `min_matches` matches.

    Such an alignment skips at most `len - min_matches` elements of either, which confines it to a
    diagonal band. Narrower bands are tried first, as most near-duplicates align near the diagonal.
    """
    rows, columns = left.tolist(), right.tolist()
    min_length = min(len(rows), len(columns))
    slack = _STRIP_COLUMNS
    while True:
        assumed_matches = max(min_length - slack, min_matches)
        if (
            _count_banded_matches(
                rows,
                columns,
                len(rows) - assumed_matches,
                len(columns) - assumed_matches,
            )
            >= min_matches
        ):
            return True
        if assumed_matches == min_matches:
            return False
        slack *= 4


def cluster_by_alignment(
    shingles: RaggedArray, threshold: float, num_connected: int
) -> np.ndarray:
    """Label each document with the lowest index in its connected component of verified alignments.

    The first `num_connected` documents are known to be connected. A pair is aligned only if it is
    not connected yet and has enough shingles in common.
    """
    min_matches = min_required_matches(
        shingles.sizes[:, None], shingles.sizes, threshold
    )
    is_candidate = np.triu(
        _intersection_sizes(label_occurrences(shingles)) >= min_matches, 1
    )
    roots = np.arange(len(min_matches))
    roots[:num_connected] = 0
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (roots != roots[i])):
            low, high = sorted((roots[i], roots[j]))
            if low != high and can_align(
                shingles[i], shingles[j], int(min_matches[i, j])
            ):
                roots[roots == high] = low
    return roots


def _count_banded_matches(
    rows: list[int], columns: list[int], lower_bandwidth: int, upper_bandwidth: int
) -> int:
    """Compute the banded LCS length, using bit-parallel column strips with one bit per cell."""
    carries, matches = [0] * len(rows), 0
    for start in range(0, len(columns), _STRIP_COLUMNS):
        strip = columns[start : start + _STRIP_COLUMNS]
        match_masks: dict[int, int] = {}
        for column, element in enumerate(strip):
            match_masks[element] = match_masks.get(element, 0) | 1 << column
        unmatched = full_mask = 2 ** len(strip) - 1
        for row in range(
            max(start - upper_bandwidth, 0),
            min(start + len(strip) + lower_bandwidth, len(rows)),
        ):
            match_bits = unmatched & match_masks.get(rows[row], 0)
            if match_bits or carries[row]:
                total = unmatched + match_bits + carries[row]
                carries[row] = total >> len(strip)
                unmatched = (total | unmatched - match_bits) & full_mask
        matches += len(strip) - unmatched.bit_count()
    return matches


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values)
    is_duplicate = np.append(False, np.diff(sets.values[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = sets.owners[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    counts = np.zeros((len(sets.sizes),) * 2)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(counts), columns[block][-1] - start + 1), np.float32)
        incidence[set_indices[block], columns[block] - start] = 1
        counts += incidence @ incidence.T
    return counts

"""MinHash signatures for all passages of a text, computed without enumerating the passages.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree over the hashed tokens of a text, a node at
`center` that spans `left` to `right` is a compact window: every passage inside it that includes
the center has the center's hash as its MinHash value.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.words import POSITION_MASK, RaggedArray, extend_rolling_hashes

# The multiplier permutes 32-bit positions, and its modular inverse recovers them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Cartesian tree nodes in text order, as positions in the batch. `right` is exclusive."""

    left: np.ndarray
    center: np.ndarray
    right: np.ndarray


class SignatureRuns(NamedTuple):
    """Runs of passages that share a `signature`, with start positions from `first` to `last`."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    tokens: RaggedArray, multiplier: np.uint64, width: int
) -> Windows:
    """Return the roughly 2n / width nodes spanning at least `width` tokens for one hash function.

    The trees of all texts are built together, one level per iteration, pruning narrow branches.
    Ties between equal tokens are broken by hashed position to keep repetitive texts' trees shallow.
    """
    position_hashes = np.arange(len(tokens.values) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    ranks = (
        np.append(tokens.values * multiplier, np.uint64(0)) & ~POSITION_MASK
        | position_hashes
    )
    spans = np.column_stack([tokens.offsets[:-1], tokens.offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        min_ranks = np.minimum.reduceat(ranks, spans.ravel())[::2]
        center = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.stack([left, center, right]))
        spans = np.column_stack([left, center, center + 1, right]).reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return Windows(*nodes[:, np.argsort(nodes[1])])


def compute_signature_runs(
    tokens: RaggedArray, band: Sequence[np.uint64], width: int
) -> SignatureRuns:
    """Group all passages of `width` tokens by their MinHash values for one LSH `band`.

    For each hash function, the windows partition the passage start positions into intervals.
    Intersecting these intervals gives runs in which all MinHash values are constant.
    """
    trees = [build_compact_windows(tokens, multiplier, width) for multiplier in band]
    interval_starts = [np.maximum(tree.left, tree.center - width + 1) for tree in trees]
    first = np.sort(np.concatenate(interval_starts))
    first = first[np.diff(first, prepend=-1) > 0]
    last = np.full(len(first), len(tokens.values))
    signature = np.full(len(first), band[0])
    for tree, starts in zip(trees, interval_starts, strict=True):
        node = np.searchsorted(starts, first, "right") - 1
        last = np.minimum(last, np.minimum(tree.center, tree.right - width)[node])
        signature = extend_rolling_hashes(signature, tokens.values[tree.center[node]])
    return SignatureRuns(signature, first, last)

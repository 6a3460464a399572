"""Apply byte-pair encoding (BPE) merges to words using segment trees.

Each leaf stores the rank of the pair starting at its position, with the position packed into the
low bits. Each internal node stores the minimum of its children, so the root is the leftmost pair
with the lowest rank. A merge updates three leaves and propagates each update to the root, so a
word of n bytes takes O(n log n) time, even for very long words.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from rillstat.llm.batches import sizes_to_offsets, concat_ranges
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GAP = -1
_SHIFT = 32
_POSITION_MASK = 2**_SHIFT - 1
# Process words in NumPy batches that fit the CPU cache, provided a batch is large enough to amortize call overhead.
_BLOCK_LEAVES = 2**16
_MIN_BATCH_SIZE = 24


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.rank_of = {
            left << _SHIFT | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self.merged = [merged for _, _, merged in rules]
        self.unranked = len(rules)
        self._pairs = pd.Index(np.fromiter(self.rank_of, np.int64))
        self._ranks = np.array([*self.rank_of.values(), self.unranked], np.int64)
        self._merged = np.array(self.merged, np.int64)

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the tokens of each word ``ids[offsets[i]:offsets[i + 1]]`` until no rule applies."""
        ids = ids.astype(np.int32)
        sizes = np.diff(offsets)
        depths = np.frexp(sizes)[1]
        for depth in np.unique(depths[sizes > 1]).tolist():
            words = np.flatnonzero(depths == depth)
            for batch in np.array_split(
                words, min(len(words), (len(words) << depth) // _BLOCK_LEAVES + 1)
            ):
                if len(batch) < _MIN_BATCH_SIZE:
                    for start, stop in zip(offsets[batch], offsets[batch + 1]):
                        ids[start:stop] = self._merge_one(ids[start:stop].tolist())
                    continue
                token_indices = concat_ranges(offsets[batch], sizes[batch])
                leaf_indices = concat_ranges(
                    np.arange(len(batch)) << depth, sizes[batch]
                )
                padded = np.full(len(batch) << depth, _GAP)
                padded[leaf_indices] = ids[token_indices]
                self._merge_together(padded, depth)
                ids[token_indices] = padded[leaf_indices]
        is_token = ids != _GAP
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets].astype(np.int32), ids[is_token]
        )

    def _merge_one(self, word: list[int]) -> list[int]:
        """Return one word's merged ids, with ``_GAP`` replacing each token merged into its left neighbour."""
        ids = [*word, _GAP]
        size = len(ids)
        next_pos = [*range(1, size), size - 1]
        prev_pos = [size - 1, *range(size - 1)]

        def leaf_key(pos: int) -> int:
            return (
                self.rank_of.get(ids[pos] << _SHIFT | ids[next_pos[pos]], self.unranked)
                << _SHIFT
                | pos
            )

        tree = [0] * size + [leaf_key(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> _SHIFT) < self.unranked:
            pos = tree[1] & _POSITION_MASK
            removed = next_pos[pos]
            ids[pos], ids[removed] = self.merged[rank], _GAP
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for changed in (prev_pos[pos], pos, removed):
                node = size + changed
                tree[node] = leaf_key(changed)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return ids[:-1]

    def _merge_together(self, ids: np.ndarray, depth: int) -> None:
        """Merge a batch of words in place, applying one merge per word in each iteration.

        Each word is padded to ``2**depth`` with ``_GAP``. The segment trees share one array, laid
        out like the lower levels of a single large tree.
        """
        size = len(ids)
        positions = np.arange(size)
        next_pos, prev_pos = positions + 1, positions - 1
        last_pos = positions[2**depth - 1 :: 2**depth]
        next_pos[last_pos] = prev_pos[:: 2**depth] = last_pos

        def leaf_keys(pos: np.ndarray) -> np.ndarray:
            return (
                self._ranks[
                    self._pairs.get_indexer(ids[pos] << _SHIFT | ids[next_pos[pos]])
                ]
                << _SHIFT
                | pos
            )

        sentinel = self.unranked << _SHIFT
        tree = np.full(2 * size, sentinel)
        pair_starts = np.flatnonzero(ids[next_pos] != _GAP)
        tree[size + pair_starts] = leaf_keys(pair_starts)
        for width in (size >> level for level in range(depth)):
            tree[width // 2 : width] = np.minimum(
                tree[width : 2 * width : 2], tree[width + 1 : 2 * width : 2]
            )
        roots = tree[size >> depth : 2 * size >> depth]
        while len(min_keys := roots[roots < sentinel]):
            pos = min_keys & _POSITION_MASK
            removed = next_pos[pos]
            ids[pos], ids[removed] = self._merged[min_keys >> _SHIFT], _GAP
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            changed = np.concatenate([prev_pos[pos], pos])
            tree[size + changed], tree[size + removed] = leaf_keys(changed), sentinel
            nodes = size + np.concatenate([changed, removed])
            for _ in range(depth):
                parent_keys = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = parent_keys

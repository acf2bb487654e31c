"""Fixed-threshold retrieval with block-max WAND (Ding and Suel, 2011).

Each task processes thousands of queries at once. They advance through the posting lists in
lockstep, so each step of the algorithm is vectorized across queries.
"""

import numpy as np

BLOCK_SIZE = 8


class BlockMaxIndex:
    """An inverted index that stores the maximum weight of each posting list and each block.

    Term and item IDs are zero-based. Weights are positive integers, so all bounds are exact.
    """

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, term_count: int
    ) -> None:
        # End each posting list with a sentinel past the last item to mark an exhausted cursor.
        self._end = int(items.max(initial=-1)) + 1
        terms = np.concatenate([terms, np.arange(term_count)])
        items = np.concatenate([items, np.full(term_count, self._end)])
        order = np.lexsort((items, terms))
        terms, self._items = terms[order], items[order]
        self._weights = np.concatenate([weights, np.zeros(term_count, np.int64)])[order]
        self._list_keys = terms * (self._end + 1)
        self._keys = self._list_keys + self._items

        self._heads = np.searchsorted(terms, np.arange(term_count))
        self._list_max = np.maximum.reduceat(self._weights, self._heads)[terms]
        is_block_start = (np.arange(len(terms)) - self._heads[terms]) % BLOCK_SIZE == 0
        self._blocks = np.cumsum(is_block_start) - 1
        block_starts = np.flatnonzero(is_block_start)
        block_ends = np.append(block_starts, len(terms))[1:] - 1
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_keys, self._block_last = (
            self._keys[block_ends],
            self._items[block_ends],
        )

        self._by_item = np.argsort(self._items, kind="stable")
        self._item_rank = np.argsort(self._by_item)

    def has_postings(self) -> np.ndarray:
        """Return a boolean mask of the terms that have at least one indexed item."""
        return self._items[self._heads] < self._end

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows for all scores of at least `threshold`.

        Queries are passed as distinct `(queries[i], terms[i])` pairs.
        """
        results = [np.zeros((0, 3), np.int64)]
        cursors = self._heads[terms]
        is_active = self._items[cursors] < self._end
        while is_active.any():
            sorted_keys = np.sort(
                queries[is_active] << 32 | self._item_rank[cursors[is_active]]
            )
            queries = sorted_keys >> 32
            cursors = self._by_item[sorted_keys & 0xFFFFFFFF]
            hits, is_active = self._step(queries, cursors, threshold)
            results.append(hits)
        return np.concatenate(results)

    def _step(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate one pivot per query and advance `cursors` (sorted by query and item) in place.

        Returns the hits and a mask of the cursors that can still produce a hit.
        """
        starts = np.flatnonzero(np.append(True, queries[1:] != queries[:-1]))
        stops = np.append(starts[1:], len(queries))
        query_count = len(starts)
        items = np.append(self._items[cursors], self._end)

        # The pivot is the first item whose cumulative score upper bound reaches the threshold.
        bounds = np.cumsum(self._list_max[cursors])
        pivot_idx = np.searchsorted(
            bounds, np.append(0, bounds[stops[:-1] - 1]) + threshold
        )
        pivots = np.where(pivot_idx < stops, items[pivot_idx], -1)
        cursor_pivots = np.repeat(pivots, stops - starts)
        leading = np.flatnonzero(items[:-1] <= cursor_pivots)
        query_idx = np.repeat(np.arange(query_count), stops - starts)[leading]

        # Score the pivot only if its block-max upper bound also reaches the threshold.
        list_keys = self._list_keys[cursors[leading]]
        pivot_keys = list_keys + pivots[query_idx]
        blocks = _seek(self._block_keys, self._blocks[cursors[leading]], pivot_keys)
        is_candidate = (
            np.bincount(query_idx, self._block_max[blocks], query_count) >= threshold
        )
        to_score = is_candidate[query_idx]
        postings = _seek(self._keys, cursors[leading[to_score]], pivot_keys[to_score])
        weights = np.where(
            self._keys[postings] == pivot_keys[to_score], self._weights[postings], 0
        )
        scores = np.bincount(query_idx[to_score], weights, query_count).astype(np.int64)
        hits = np.stack([queries[starts], pivots, scores], axis=1)[scores >= threshold]

        # Otherwise skip ahead: no item can match before a block boundary or the next list's cursor.
        next_list_idx = starts + np.bincount(query_idx, minlength=query_count)
        skip_targets = np.where(next_list_idx < stops, items[next_list_idx], self._end)
        np.minimum.at(skip_targets, query_idx, self._block_last[blocks] + 1)
        targets = np.where(is_candidate, pivots + 1, skip_targets)
        cursors[leading] = _seek(
            self._keys, cursors[leading], list_keys + targets[query_idx]
        )
        return hits, (cursor_pivots >= 0) & (self._items[cursors] < self._end)


def _seek(keys: np.ndarray, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Advance each position to the first key >= its target. Most need at most one step."""
    positions = positions + (keys[positions] < targets)
    unresolved = np.flatnonzero(keys[positions] < targets)
    positions[unresolved] = np.searchsorted(keys, targets[unresolved])
    return positions

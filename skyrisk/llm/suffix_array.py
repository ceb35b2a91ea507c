"""A suffix array over one shard's token ids, with vectorised binary search for batches of queries."""

from typing import NamedTuple

import numpy as np

# Separates documents and replaces words absent from all queries. Matches nothing, not even itself.
SEPARATOR_TOKEN = -1


class SuffixMatches(NamedTuple):
    """Per-query results: the longest match's length, one position of it, and window occurrences.

    The occurrences of the window are `SuffixArray.order[first : first + count]`.
    """

    longest: np.ndarray
    place: np.ndarray
    first: np.ndarray
    count: np.ndarray


class SuffixArray:
    """The word positions in `tokens`, sorted by suffix. `tokens` must end with a separator."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def search(
        self, queries: np.ndarray, starts: np.ndarray, window_sizes: np.ndarray
    ) -> SuffixMatches:
        """Look up the suffixes of `queries` that begin at `starts` and end at the next separator.

        A query's window is its first `window_sizes[i]` tokens. All queries advance together, one
        token at a time, each narrowing its range of the array with two binary searches.
        """
        matches = SuffixMatches(*np.zeros((4, len(starts)), np.int64))
        active = np.arange(len(starts))
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        depth = 0
        while len(active):
            targets = queries[starts[active] + depth]
            low = self._first_not_below(targets, depth, low, high)
            high = self._first_not_below(targets + 1, depth, low, high)
            has_match = (low < high) & (targets != SEPARATOR_TOKEN)
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            depth += 1
            matches.longest[active], matches.place[active] = depth, self.order[low]
            complete = window_sizes[active] == depth
            matches.first[active[complete]], matches.count[active[complete]] = (
                low[complete],
                (high - low)[complete],
            )
        return matches

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound in a range of suffixes sharing a `depth`-token prefix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(tokens)
    order = np.flatnonzero(tokens != SEPARATOR_TOKEN)
    # Separators keep these initial ranks, which are unique and lower than any word's rank.
    ranks = np.arange(size)
    tied = np.arange(len(order))
    keys = tokens[order]
    prefix_length = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        positions = order[tied[sort_idx]]
        order[tied] = positions
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = size + np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * (2 * size) + ranks[positions + prefix_length]
        prefix_length *= 2
    return order

"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

All queries in a chunk traverse the index in lockstep, so each WAND iteration takes a few vectorised
operations for thousands of passages.
"""

import numpy as np

from tillwise.llm.words import HashIndex, mark_run_starts

BLOCK_POSTINGS = 8
# Impacts are stored as fixed-point integers at this scale, so bounds and scores sum without rounding error.
IMPACT_SCALE = 2**20


class BlockMaxIndex:
    """Posting lists of ``(entry, impact)`` keyed by term hash, with the maximum impact per list and per block."""

    def __init__(self, hashes: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        keys, term_ids = np.unique(hashes, return_inverse=True)
        self._dictionary = HashIndex(keys)
        # Sentinel entry that terminates every posting list and marks a cursor as exhausted.
        self._end = int(entries.max(initial=0)) + 1
        term_ids = np.append(term_ids, np.arange(len(keys)))
        entries = np.append(entries, np.full(len(keys), self._end))
        impacts = np.append(
            np.ceil(impacts * IMPACT_SCALE), np.zeros(len(keys))
        ).astype(np.int64)
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._addresses = term_ids * (self._end + 1) + self._entries
        self._firsts = np.flatnonzero(mark_run_starts(term_ids))
        self._list_max = np.maximum.reduceat(self._impacts, self._firsts)[term_ids]

        list_positions = np.arange(len(term_ids)) - self._firsts[term_ids]
        block_starts = np.flatnonzero(
            (list_positions % BLOCK_POSTINGS == 0) | (self._entries == self._end)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._entries, block_starts)
        self._block_addresses = np.maximum.reduceat(self._addresses, block_starts)

        self._by_entry = np.argsort(self._entries, kind="stable")
        self._entry_rank = np.argsort(self._by_entry)

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term is not indexed."""
        return self._dictionary.find(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, entry and score of every match scoring at least ``threshold``, which must be positive.

        The arguments are parallel arrays of query ids and their indexed terms. A duplicate term counts once.
        """
        min_score = max(1, int(threshold * IMPACT_SCALE))
        matches = [np.empty((3, 0), np.int64)]
        postings = self._firsts[term_ids]
        while len(postings):
            cursors = np.sort(query_ids << 32 | self._entry_rank[postings])
            cursors = cursors[mark_run_starts(cursors)]
            query_ids = cursors >> 32
            postings = self._by_entry[cursors & 0xFFFFFFFF]
            query_ids, postings, pivots = self._pivots(query_ids, postings, min_score)
            matches.append(self._advance(query_ids, postings, pivots, min_score))
            is_active = self._entries[postings] < self._end
            query_ids = query_ids[is_active]
            postings = postings[is_active]
        query_ids, entries, scores = np.concatenate(matches, axis=1)
        return query_ids, entries, scores / IMPACT_SCALE

    def _pivots(
        self, query_ids: np.ndarray, postings: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's first entry whose list-max upper bound reaches ``min_score``. Drop queries without one."""
        query_starts = np.flatnonzero(mark_run_starts(query_ids))
        cumulative_bounds = np.append(0, np.cumsum(self._list_max[postings]))
        pivot_idx = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_starts] + min_score
            )
            - 1
        )
        cursor_counts = np.diff(query_starts, append=len(query_ids))
        has_pivot = pivot_idx < query_starts + cursor_counts
        keep_mask = np.repeat(has_pivot, cursor_counts)
        return (
            query_ids[keep_mask],
            postings[keep_mask],
            np.repeat(
                self._entries[postings[pivot_idx[has_pivot]]], cursor_counts[has_pivot]
            ),
        )

    def _advance(
        self,
        query_ids: np.ndarray,
        postings: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
    ) -> np.ndarray:
        """Score the pivots that pass the block-max check, skip the other blocks, and advance ``postings`` in place."""
        entries = self._entries[postings]
        entries_after_pivot = np.where(entries > pivots, entries, self._end)
        next_entries = np.minimum.reduceat(
            entries_after_pivot, np.flatnonzero(mark_run_starts(query_ids))
        )
        advance_idx = np.flatnonzero(entries <= pivots)
        query_ids = query_ids[advance_idx]
        pivots = pivots[advance_idx]
        base_addresses = self._addresses[postings[advance_idx]] - entries[advance_idx]
        is_query_start = mark_run_starts(query_ids)
        query_starts = np.flatnonzero(is_query_start)
        group_ids = np.cumsum(is_query_start) - 1

        block_idx = np.searchsorted(self._block_addresses, base_addresses + pivots)
        is_candidate = (
            np.add.reduceat(self._block_max[block_idx], query_starts) >= min_score
        )
        candidate_idx = np.flatnonzero(is_candidate[group_ids])
        posting_idx = np.searchsorted(
            self._addresses, base_addresses[candidate_idx] + pivots[candidate_idx]
        )
        impacts = np.where(
            self._entries[posting_idx] == pivots[candidate_idx],
            self._impacts[posting_idx],
            0,
        )
        scores = np.bincount(
            group_ids[candidate_idx], impacts, len(query_starts)
        ).astype(np.int64)

        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_last[block_idx], query_starts) + 1,
            next_entries,
        )
        targets = np.where(is_candidate, pivots[query_starts] + 1, skip_targets)
        postings[advance_idx] = np.searchsorted(
            self._addresses, base_addresses + targets[group_ids]
        )
        return np.stack([query_ids[query_starts], pivots[query_starts], scores])[
            :, scores >= min_score
        ]

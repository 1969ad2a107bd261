"""Exact byte-pair encoding (BPE) merges: repeatedly merge the leftmost lowest-rank pair into one token."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from foreglass.llm.batches import group_into_lists

# Words up to this length are merged in a batch, as rows of a matrix. The cost is quadratic in word length.
SHORT_WORD_BYTES = 64


class MergeTable:
    """BPE merge rules in rank order, each given as the ids of the left, right and merged tokens."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0].astype(np.int64) << 32 | rules[:, 1])
        self._unions = rules[:, 2].astype(np.int32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each word's merged tokens, given a flat array of single-byte ``symbols`` and word ``offsets``."""
        lengths = np.diff(offsets)
        results = [
            (np.empty(0, np.int64), symbols[:0]),
            *self._merge_short(symbols, offsets, lengths),
        ]
        for word_id in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long(symbols[offsets[word_id] : offsets[word_id + 1]])
            results.append((np.full(len(tokens), word_id), tokens))
        word_ids, tokens = map(np.concatenate, zip(*results))
        return group_into_lists(tokens, word_ids, len(lengths))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Ranks are unsigned, so the -1 for a pair with no rule sorts last."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ):
        """Merge short words in batches of decreasing width, yielding word ids and tokens.

        At each width, a word is either emitted because no rule applies, or merged once and carried to the next.
        """
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=1)
        word_ids = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_tokens = symbols[offsets[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            if width == 1:
                yield word_ids, tokens.ravel()
                return
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_ids)), merge_pos]
            can_merge = min_ranks < len(self._unions)
            yield np.repeat(word_ids[~can_merge], width), tokens[~can_merge].ravel()

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            word_ids = word_ids[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(word_ids), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_ids), width - 2)
            tokens[np.arange(len(word_ids)), merge_pos] = self._unions[
                min_ranks[can_merge]
            ]
            for affected_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((affected_pos >= 0) & (affected_pos < width - 2))
                cols = affected_pos[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word in O(n log n) time, using a min-heap of pairs over a doubly linked list of tokens."""
        tokens, end = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < end
                and (pair := tokens[left] << 32 | tokens[next_pos[left]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for position in range(end):
            push_pair(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < end and tokens[left] << 32 | tokens[right] == pair:
                tokens[left], tokens[right] = int(self._unions[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return np.array([token for token in tokens if token >= 0], np.int32)

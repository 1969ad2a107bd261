"""ProbMinHash (Ertl, 2020) and the probability Jaccard similarity that it estimates, on weighted word shingles."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.batches import (
    hash_strings,
    to_list_array,
    mix,
    lengths_to_offsets,
    split_words,
    with_computed_columns,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_BATCH = 64


class Shingles(NamedTuple):
    """A text's distinct shingles as ascending 64-bit hashes, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ProbMinHash:
    """Text similarity over shingles of ``shingle_words`` lower-cased words. A shorter text forms a single shingle.

    A shingle that occurs n times has weight 1 + ln n, so repetition counts without dominating the score.
    Without repeated shingles this reduces to plain Jaccard similarity. The default LSH bands give 99.7 % recall
    for pairs exactly at the threshold, and 99.996 % at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 8

    def sign(self, texts: DataFrame) -> DataFrame:
        """Add ``bands``, the LSH bucket hashes of ``text``. The array is empty if the text has no words."""

        def compute_bands(strings: pa.StringArray) -> list:
            shingle_sets = weighted_shingles(strings, self.shingle_words)
            non_empty = [shingles for shingles in shingle_sets if len(shingles.hashes)]
            bands = np.tile(
                np.arange(self.n_bands, dtype=np.uint64), (len(non_empty), 1)
            )
            for start in range(0, len(non_empty), _TEXTS_PER_BATCH):
                batch = slice(start, start + _TEXTS_PER_BATCH)
                for registers in np.hsplit(
                    signatures(non_empty[batch], self.n_bands * self.band_rows),
                    self.band_rows,
                ):
                    bands[batch] = mix(bands[batch] + registers)
            lengths = [
                self.n_bands if len(shingles.hashes) else 0 for shingles in shingle_sets
            ]
            return [to_list_array(bands.ravel().view(np.int64), lengths)]

        return with_computed_columns(
            texts, [F.col("text")], "bands array<long>", compute_bands
        )

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Add ``hashes``, one for each distinct shingle of ``text``, and ``mass``, the sum of their weights."""

        def compute_shingles(strings: pa.StringArray) -> list:
            shingle_sets = weighted_shingles(strings, self.shingle_words)
            return [
                [s.hashes.view(np.int64) for s in shingle_sets],
                [s.weights.sum() for s in shingle_sets],
            ]

        return with_computed_columns(
            texts, [F.col("text")], "hashes array<long>, mass double", compute_shingles
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add the exact ``similarity`` of ``text_a`` and ``text_b``."""

        def compute_similarity(*columns: pa.StringArray) -> list:
            return [
                list(
                    map(
                        probability_jaccard,
                        *(weighted_shingles(col, self.shingle_words) for col in columns)
                    )
                )
            ]

        return with_computed_columns(
            pairs,
            [F.col("text_a"), F.col("text_b")],
            "similarity double",
            compute_similarity,
        )


def weighted_shingles(texts: pa.StringArray, shingle_size: int) -> list[Shingles]:
    """Return the distinct shingle hashes and their weights for each text."""
    unique_words, word_ids, text_indices = split_words(pc.utf8_lower(texts))
    lengths = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that shingles never cross into the next and a short text still fills one shingle.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(word_ids)) + text_indices * shingle_size] = hash_strings(
        unique_words
    )[word_ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        hashes = hashes * _GOLDEN_GAMMA + padded[i : i + len(hashes)]
    hashes = mix(hashes)

    n_shingles = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hash_counts = (
        np.unique(hashes[start : start + n], return_counts=True)
        for start, n in zip(starts, n_shingles)
    )
    return [
        Shingles(distinct_hashes, 1 + np.log(counts))
        for distinct_hashes, counts in hash_counts
    ]


def signatures(shingle_sets: list[Shingles], n_registers: int) -> np.ndarray:
    """Compute each text's signature: the earliest-arriving shingle hash per register. No shingle set may be empty.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals are assigned
    to random registers. Sampling stops once its arrival time exceeds the text's largest register minimum, so a text
    with n shingles and m registers needs about n + m log m draws rather than n * m.
    """
    hashes, weights = map(np.concatenate, zip(*shingle_sets))
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    min_times = np.full(len(shingle_sets) * n_registers, np.inf)
    register_hashes = np.zeros(len(min_times), np.uint64)
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        n_drawn += len(draws)
        random_bits = mix(hashes + (draws * _GOLDEN_GAMMA)[:, None])
        uniform = ((random_bits >> np.uint64(20)).view(np.int64) + 0.5) * 2.0**-44
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / weights
        registers = text_indices * n_registers + (
            (random_bits.view(np.int64) & 0xFFFFF) * n_registers >> 20
        )

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        register_hashes[registers.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]
        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(len(shingle_sets), -1).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        elapsed = times[-1, active]
    return register_hashes.reshape(len(shingle_sets), -1)


def probability_jaccard(a: Shingles, b: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(a[j] / a[i], b[j] / b[i]). When sorted by
    the ratio a / b, the maximum switches arguments only once, so cumulative sums give all the denominators.
    """
    _, a_indices, b_indices = np.intersect1d(
        a.hashes, b.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(a.weights[a_indices] / b.weights[b_indices])
    x = a.weights[a_indices[order]]
    y = b.weights[b_indices[order]]
    a_suffix_sums = a.weights.sum() - (np.cumsum(x) - x)
    b_prefix_sums = b.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (a_suffix_sums / x + b_prefix_sums / y)).sum())

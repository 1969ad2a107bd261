"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of lowercased words, each word padded with a space on both
sides. A document is assigned the language whose profile has the smallest out-of-place distance. N-grams are
identified by a 32-bit hash, which also breaks frequency ties.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreglass.llm.batches import map_slices, lengths_to_offsets, with_computed_columns
from foreglass.llm.columns import clean_utf8
from foreglass.runtime import repartition_if_small

UNDETERMINED = "und"
HASH_MULTIPLIER = 0x9E3779B1
_WINDOW_CHARS = 1 << 19
_RANKING_SHARDS = 16
# Text that only shares a language's alphabet scores about a third of its median; text in the language scores over half.
_SHARE_OF_USUAL_SCORE = 0.45
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks per language.

    ``ranks[l, g]`` is the 0-based rank of n-gram ``grams[g]`` in ``languages[l]``, or -1 if absent. The last column
    represents all out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: pd.Index
    ranks: np.ndarray
    size: int
    max_n: int


def learn_profiles(
    docs: DataFrame, size: int = 1000, max_n: int = 4
) -> LanguageProfiles:
    """Build an n-gram profile for each ``lang`` from its ``text``. Only ``size`` rows per language are collected.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """

    def count_batch(texts: pa.StringArray, langs: pa.StringArray) -> list:
        langs = langs.dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(texts, langs.indices.to_numpy(), max_n)
        return [langs.dictionary.take(lang_ids), ngrams, counts]

    labelled = repartition_if_small(
        docs.where(F.col("lang").isNotNull()).select("text", "lang")
    )
    partial_counts = map_slices(
        labelled,
        [clean_utf8("text"), F.col("lang")],
        "lang string, gram long, n long",
        count_batch,
        2 << 20,
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Take the top n-grams per shard first, so the task that ranks a whole language reads a bounded number of rows.
    sharded = totals.withColumn(
        "shard", F.pmod(F.xxhash64("gram"), F.lit(_RANKING_SHARDS))
    )
    top_ngrams = _top_ngrams_per_group(
        _top_ngrams_per_group(sharded, size, "lang", "shard"), size, "lang"
    ).toArrow()

    languages, row_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, col_indices = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams) + 1), -1, np.int32)
    ranks[row_indices, col_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), pd.Index(ngrams), ranks, size, max_n)


def _top_ngrams_per_group(totals: DataFrame, size: int, *group_cols: str) -> DataFrame:
    """Return the ``size`` most frequent n-grams in each group, with their 1-based ``rank``."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("n"), "gram")
    )
    return totals.withColumn("rank", rank).where(F.col("rank") <= size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, top_k: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based on the ``top_k`` most frequent n-grams of each full ``text``.

    An n-gram missing from a profile incurs a penalty equal to the profile size. The score is 1 if all ranks match
    and 0 if no n-gram is shared. Ties go to the language that sorts first. A text that is null or has no letters
    gets ``und`` and 0, as does every text if there are no profiles. Rows are scored independently, and existing
    columns with either name are overwritten.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batch(texts: pa.StringArray) -> list:
        doc_indices, ngrams, doc_ranks = _document_profiles(
            texts, profiles.max_n, min(top_k, profiles.size)
        )
        max_distances = np.bincount(doc_indices, minlength=len(texts)) * float(
            profiles.size
        )
        col_indices = profiles.grams.get_indexer(ngrams)
        distances = [
            np.bincount(
                doc_indices,
                np.where(lang_ranks < 0, profiles.size, abs(lang_ranks - doc_ranks)),
                len(texts),
            )
            for lang_ranks in (profile[col_indices] for profile in profiles.ranks)
        ]
        distances = np.array([*distances, max_distances])
        nearest = np.where(
            max_distances > 0, distances.argmin(axis=0), len(profiles.languages)
        )
        return [
            labels.take(nearest),
            (max_distances - distances.min(axis=0)) / max_distances.clip(min=1),
        ]

    return with_computed_columns(
        repartition_if_small(docs),
        [clean_utf8("text")],
        "lang_pred string, score double",
        predict_batch,
        1 << 17,
    )


def learn_min_scores(predictions: DataFrame) -> dict[str, float]:
    """Compute a score threshold for each ``lang`` from the output of ``identify_language`` on the training set.

    The threshold is a fraction of the language's median score, since profiles cover some scripts far better than
    others and the median is robust to a few junk or mislabelled documents. Rounding bounds the number of distinct
    values the median aggregate has to buffer.
    """
    scored = predictions.where(F.col("lang").isNotNull() & (F.col("score") > 0))
    medians = scored.groupBy("lang").agg(F.median(F.round("score", _SCORE_DECIMALS)))
    return {lang: _SHARE_OF_USUAL_SCORE * median for lang, median in medians.collect()}


def is_identified(min_scores: dict[str, float]) -> Column:
    """Return whether an ``identify_language`` prediction meets its language's ``learn_min_scores`` threshold."""
    min_score_map = F.create_map(
        *(F.lit(item) for pair in min_scores.items() for item in pair)
    )
    min_score = F.try_element_at(
        min_score_map.cast("map<string, double>"), F.col("lang_pred")
    )
    return (
        (F.col("lang_pred") != UNDETERMINED)
        & min_score.isNotNull()
        & (F.col("score") >= min_score)
    )


def _document_profiles(
    texts: pa.StringArray, max_n: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and rank of each text's ``size`` most frequent n-grams."""
    doc_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), max_n)
    max_count = counts.max(initial=0)
    # Sorting integers that encode their own index is several times faster than a stable argsort.
    order = np.sort(
        (doc_indices * max_count + max_count - counts) * len(counts)
        + np.arange(len(counts))
    ) % max(1, len(counts))
    ranks = (
        np.arange(len(counts))
        - lengths_to_offsets(np.bincount(doc_indices))[doc_indices]
    )
    in_profile = ranks < size
    return doc_indices[in_profile], ngrams[order[in_profile]], ranks[in_profile]


def _count_ngrams(
    texts: pa.StringArray, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Return group ids, n-gram hashes and counts, sorted by group and hash."""

    def merge_counts(a: tuple, b: tuple) -> tuple:
        keys, inverse = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([a[1], b[1]])).astype(np.int64)

    keys, counts = reduce(
        merge_counts,
        (
            np.unique(keys, return_counts=True)
            for keys in _iter_ngram_keys(texts, group_ids, max_n)
        ),
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _iter_ngram_keys(
    texts: pa.StringArray, group_ids: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield each n-gram's group id and hash packed into an int64, one window at a time to limit memory use."""
    lowercased = pc.utf8_lower(texts)
    stream = " ".join(["", *lowercased.to_pylist(), " " * max_n])
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        width = min(_WINDOW_CHARS, offsets[-1] - start)
        code_points = np.frombuffer(
            stream[start : start + width + max_n].encode("utf-32-le"), "<u4"
        )
        is_letter = np.char.isalpha(code_points.view("<U1"))
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
        group_bits = np.repeat(
            group_ids.astype(np.int64) << 32,
            np.diff(offsets.clip(start, start + width)),
        )

        hashes = np.zeros(width, np.uint32)
        inside_word = np.ones(width, bool)
        keys = []
        for last in range(max_n):
            hashes = (hashes + code_points[last : last + width]) * np.uint32(
                HASH_MULTIPLIER
            )
            if last < 2:
                keys.append(
                    (group_bits | hashes)[
                        is_letter[:width] | is_letter[last : last + width]
                    ]
                )
            else:
                inside_word &= is_letter[last - 1 : last - 1 + width]
                keys.append((group_bits | hashes)[inside_word])
        yield np.concatenate(keys)

"""Rule-based URL filtering, with a character-level language model classifier for URLs that match no rule.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a byte from the
longest context that meets the minimum count, interpolated with the shorter contexts. The per-byte log-likelihood
ratio is calibrated to a probability by Platt scaling on held-out URLs.

The n-gram count table grows with the input and is keyed by the 64-bit hash of each context and each continuation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from foreglass.llm.batches import (
    get_utf8_buffers,
    map_slices,
    mix,
    ranges,
    with_computed_columns,
)
from foreglass.llm.columns import (
    columns_except,
    clean_utf8,
    unique_column_name,
    url_host,
    url_path,
)
from foreglass.llm.joins import Lookup
from foreglass.runtime import repartition_for_compute, materialize

ALLOW, BLOCK = "allow", "block"

# Sentinel bytes that never occur in valid UTF-8.
_START, _END = 0xFE, 0xFF
_CALIBRATION_FOLDS = 5
_RATIO_DECIMALS = 3
_SLICE_BYTES = 1 << 18
_COUNT_COLUMNS = ["gram", "accepted", "rejected"]


class UrlRule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The ``accepted`` and ``rejected`` counts per ``gram`` (context or continuation), plus calibration parameters."""

    counts: Lookup
    max_order: int
    min_count: int
    smoothing: float
    slope: float = 0.0
    intercept: float = 0.0


class _Scorer:
    """In-memory URL scorer. ``counts`` must include every model row that the scored URLs look up."""

    def __init__(
        self, counts: pa.Table, max_order: int, min_count: int, smoothing: float
    ):
        grams, *class_counts = (counts[name].to_numpy() for name in _COUNT_COLUMNS)
        self._grams = pd.Index(grams)
        # The extra last column holds zero counts for unknown n-grams.
        self._counts = np.pad(class_counts, ((0, 0), (0, 1)))
        self._max_order = max_order
        self._min_count = min_count
        self._smoothing = smoothing

    def log_ratio(self, urls: pa.StringArray) -> np.ndarray:
        """Return the rejected-to-accepted log-likelihood ratio of each URL, in nats per byte."""
        lengths = np.diff(get_utf8_buffers(urls)[1]) + 1
        probability = np.full((2, lengths.sum()), 1 / 256)
        meets_min_count = np.ones(probability.shape, bool)
        for contexts, symbols in _iter_contexts_and_symbols(urls, self._max_order):
            context_counts = self._counts[:, self._grams.get_indexer(contexts)]
            continuation_counts = self._counts[
                :, self._grams.get_indexer(contexts ^ symbols)
            ]
            meets_min_count &= context_counts >= self._min_count
            interpolated = (continuation_counts + self._smoothing * probability) / (
                context_counts + self._smoothing
            )
            probability = np.where(meets_min_count, interpolated, probability)
        row_indices = np.repeat(np.arange(len(urls)), lengths)
        return (
            np.bincount(row_indices, np.log(probability[1] / probability[0])) / lengths
        )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url`` by its matching rule, falling back to models trained on all rule-matched URLs.

    Adds the columns of ``apply_rules`` and ``score``. An unmatched URL is blocked if ``p_block`` exceeds the
    threshold. If no rule matches any URL, all are allowed. A null URL is treated as an empty string. Every row gets
    a verdict, duplicate rows are counted each time, and output columns overwrite input columns of the same name.
    """
    labelled_df = apply_rules(pages, rules)
    model_verdict = F.when(F.col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    return score(labelled_df, train(labelled_df)).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches).

    Block rules take precedence over allow rules of the same length.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith("." + rule.host) & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    best_match = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )
    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def train(
    examples: DataFrame, max_order: int = 7, min_count: int = 3, smoothing: float = 4.0
) -> UrlModel:
    """Train on every ``url`` that has a ``verdict``. Each n-gram is counted separately, with no cap on their number.

    A fifth of the URLs is held out and scored by a model trained on the rest to calibrate the ratio. The holdout
    counts are then added to the final model.
    """
    labelled_df = examples.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url",
        (F.col("verdict") == BLOCK).cast("int").alias("rejected"),
        (F.pmod(F.xxhash64(_normalised_url()), F.lit(_CALIBRATION_FOLDS)) == 0)
        .cast("int")
        .alias("apart"),
    )

    def count_ngrams(
        urls: pa.StringArray, rejected: pa.Array, holdout: pa.Array
    ) -> Sequence:
        flags = np.repeat(
            2 * holdout.to_numpy() + rejected.to_numpy(),
            np.diff(get_utf8_buffers(urls)[1]) + 1,
        )
        counts_by_order = []
        for contexts, symbols in _iter_contexts_and_symbols(urls, max_order):
            codes, uniques = pd.factorize(contexts)
            keys, n = np.unique(codes << 11 | symbols << 2 | flags, return_counts=True)
            counts_by_order.append(
                [
                    uniques[keys >> 11],
                    keys >> 2 & 511,
                    keys >> 1 & 1,
                    n * (~keys & 1),
                    n * (keys & 1),
                ]
            )
        return np.concatenate(counts_by_order, axis=1)

    schema = "context long, symbol long, apart long, accepted long, rejected long"
    partial_df = map_slices(
        labelled_df,
        [_normalised_url(), F.col("rejected"), F.col("apart")],
        schema,
        count_ngrams,
        _SLICE_BYTES,
    )
    events = materialize(
        partial_df.groupBy("context", "symbol", "apart").agg(*_count_aggregates()),
        "url-events",
    )

    base_model = UrlModel(
        _counts(events.where(F.col("apart") == 0), min_count),
        max_order,
        min_count,
        smoothing,
    )
    holdout_df = score(labelled_df.where(F.col("apart") == 1), base_model)
    histogram = (
        holdout_df.groupBy(F.round("log_ratio", _RATIO_DECIMALS), "rejected")
        .count()
        .toArrow()
    )
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )
    return replace(
        base_model, counts=_counts(events, min_count), slope=slope, intercept=intercept
    )


def score(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio`` and ``p_block``, the calibrated probability that the ``url`` should be blocked.

    The counts are broadcast if their measured size allows, and joined otherwise. Both strategies give the same result.
    """
    settings = model.max_order, model.min_count, model.smoothing
    with_ratio = _ratio_by_broadcast if model.counts.is_small else _ratio_by_join
    margin = model.slope * F.col("log_ratio") + model.intercept
    return with_ratio(pages, model.counts, *settings).withColumn(
        "p_block", 0.5 + 0.5 * F.tanh(margin / 2)
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("accepted", "rejected")]


def _counts(events: DataFrame, min_count: int) -> Lookup:
    """Build a lookup with a row per context and per continuation, pruning contexts that both models back off from."""
    continuation = F.struct(
        F.col("context").bitwiseXOR(F.col("symbol")).alias("gram"),
        "accepted",
        "rejected",
    )
    symbol_counts = (
        events.repartition("context")
        .groupBy("context", "symbol")
        .agg(*_count_aggregates())
    )
    contexts = symbol_counts.groupBy("context").agg(
        F.collect_list(continuation).alias("continuations"), *_count_aggregates()
    )
    frequent_contexts = contexts.where(F.greatest("accepted", "rejected") >= min_count)
    context = F.struct(F.col("context").alias("gram"), "accepted", "rejected")
    return Lookup(
        frequent_contexts.select(F.inline(F.array_append("continuations", context))),
        "url-counts",
    )


def _ratio_by_broadcast(
    pages: DataFrame, counts: Lookup, *settings: float
) -> DataFrame:
    scorer = pages.sparkSession.sparkContext.broadcast(
        _Scorer(counts.rows.toArrow(), *settings)
    )

    def score_slice(urls: pa.StringArray) -> list:
        return [scorer.value.log_ratio(urls)]

    return with_computed_columns(
        pages, [_normalised_url()], "log_ratio double", score_slice, _SLICE_BYTES
    )


def _ratio_by_join(
    pages: DataFrame, counts: Lookup, max_order: int, *settings: float
) -> DataFrame:
    """Hash-partition the distinct URLs into slices, and join each slice's deduplicated n-grams to their counts."""
    texts = materialize(
        pages.select(_normalised_url().alias("text")).distinct(), "url-texts"
    )
    n_slices = math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / _SLICE_BYTES
    )

    def group_by_slice(key: str) -> GroupedData:
        return repartition_for_compute(
            texts.withColumn(key, F.pmod(F.xxhash64("text"), F.lit(n_slices))), key
        ).groupBy(key)

    def extract_ngrams(urls: pa.Table) -> pa.Table:
        events = _iter_contexts_and_symbols(urls["text"].combine_chunks(), max_order)
        grams = pd.unique(
            np.concatenate(
                [
                    pd.unique(np.r_[context, context ^ symbol])
                    for context, symbol in events
                ]
            )
        )
        return pa.table(
            {"gram": grams, "wanted_by": pa.repeat(urls["wanted_by"][0], len(grams))}
        )

    def score_slice(urls: pa.Table, slice_counts: pa.Table) -> pa.Table:
        ratio = _Scorer(slice_counts, max_order, *settings).log_ratio(
            urls["text"].combine_chunks()
        )
        return pa.table({"text": urls["text"], "log_ratio": ratio})

    slice_ngrams = group_by_slice("wanted_by").applyInArrow(
        extract_ngrams, "gram long, wanted_by long"
    )
    # Even the most frequent n-gram appears only once per slice, so the join key needs no salting.
    grouped_counts = slice_ngrams.join(counts.rows.hint("merge"), "gram").groupBy(
        "wanted_by"
    )
    ratios = Lookup(
        group_by_slice("slice")
        .cogroup(grouped_counts)
        .applyInArrow(score_slice, "text string, log_ratio double"),
        "url-ratios",
    )
    join_key = unique_column_name(pages, "text")
    keyed_df = pages.select(
        *columns_except(pages, ["log_ratio"]), _normalised_url().alias(join_key)
    )
    return ratios.join(keyed_df, join_key, "left").drop(join_key)


def _normalised_url() -> Column:
    """Lowercase the URL and strip the scheme and fragment, which carry no information about the page."""
    return F.lower(F.regexp_replace(clean_utf8("url"), r"(?s)^[A-Za-z]+://|#.*", ""))


def _iter_contexts_and_symbols(
    urls: pa.StringArray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every byte's context hash and symbol (1 to 256) for each order from 0 to ``max_order``.

    The XOR of the two is the continuation hash.
    """
    data, offsets = get_utf8_buffers(urls)
    symbols = np.insert(data, offsets[1:], _END).astype(np.uint64)
    positions = ranges(np.zeros(len(urls), np.int64), np.diff(offsets) + 1)
    context = mix(np.ones(len(symbols), np.uint64))
    for order in range(max_order + 1):
        yield context.view(np.int64), symbols.view(np.int64) + 1
        context = mix(
            context
            + np.where(
                positions > order, np.roll(symbols, order + 1), np.uint64(_START)
            )
        )


def _fit_platt_scaling(
    ratios: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram by Newton's method. Platt's label smoothing keeps the slope finite."""
    n_rejected = counts @ rejected
    n_accepted = counts @ (1 - rejected)
    targets = np.where(
        rejected == 1, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    design = np.column_stack(
        [ratios * bool(n_rejected and n_accepted), np.ones(len(ratios))]
    )

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return counts @ (np.logaddexp(0, margins) - targets * margins)

    params = np.zeros(2)
    for _ in range(100):
        p = 0.5 + 0.5 * np.tanh(design @ params / 2)
        hessian = design.T @ (design * (counts * p * (1 - p))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.lstsq(
            hessian, design.T @ (counts * (p - targets)), rcond=None
        )[0]
        params = min((params - step / 2**halvings for halvings in range(12)), key=loss)
        if abs(step).max() < 1e-8:
            break
    return float(params[0]), float(params[1])

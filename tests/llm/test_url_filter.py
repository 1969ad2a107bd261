"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from foreglass.llm import joins, url_filter
from foreglass.llm.queries import URL_RULES
from foreglass.llm.url_filter import ALLOW, BLOCK, UrlRule
from foreglass.runtime import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import records, rows


def pages(spark, urls):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string")
    )


def test_applies_longest_rule_matching_host_or_subdomain(spark):
    cases = {
        "https://A.Example.ORG/es/1?x=/y#z": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://com/fr/a://b\nc": ("com", "/fr/a://b\nc", "com/fr/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.Com:80/de/": ("É.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = rows(
        url_filter.apply_rules(pages(spark, cases), URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in result] == list(cases.values())


def make_labelled_urls(spark, urls_by_verdict):
    return create_local_df(
        spark,
        [(url, v) for v in urls_by_verdict for url in urls_by_verdict[v]],
        "url string, verdict string",
    )


def score_log_ratios(spark, urls, model) -> list[float]:
    return [
        ratio
        for _, ratio in rows(
            url_filter.score(pages(spark, urls), model), "page_id", "log_ratio"
        )
    ]


def reference_log_ratios(
    urls: list[str], urls_by_verdict: dict, max_order: int
) -> list[float]:
    def extract_ngrams(url: str) -> list[list[tuple]]:
        symbols = ("start",) * max_order + (*url.encode(), "end")
        orders = range(max_order + 1)
        return [
            [(symbols[i - k : i], symbols[i]) for k in orders]
            for i in range(max_order, len(symbols))
        ]

    def compute_log_likelihoods(verdict: str):
        train_ngrams = [
            ngram
            for train_url in urls_by_verdict[verdict]
            for ngrams in extract_ngrams(train_url)
            for ngram in ngrams
        ]
        ngram_counts = Counter(train_ngrams)
        context_counts = Counter(context for context, _ in train_ngrams)
        for url in urls:
            total = 0.0
            for ngrams in extract_ngrams(url):
                p = 1 / 256
                for ngram in (
                    ngram for ngram in ngrams if context_counts[ngram[0]] >= 3
                ):
                    p = (ngram_counts[ngram] + 4 * p) / (context_counts[ngram[0]] + 4)
                total += math.log(p)
            yield total / len(extract_ngrams(url))

    return [
        blocked - allowed
        for blocked, allowed in zip(
            compute_log_likelihoods(BLOCK), compute_log_likelihoods(ALLOW)
        )
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_log_ratio_matches_reference_markov_models(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    urls_by_verdict = {
        ALLOW: [f"news.test/{i}" for i in range(9)],
        BLOCK: [f"bet{i}.test/é" for i in range(7)],
    }
    model = url_filter.train(make_labelled_urls(spark, urls_by_verdict), max_order=3)
    urls = ["news.test/77", "bet.test/é", "", "x", "x"]
    assert score_log_ratios(spark, [*urls, None], model) == pytest.approx(
        reference_log_ratios([*urls, ""], urls_by_verdict, 3), rel=1e-5
    )


def test_millions_of_ngrams_are_counted_without_collisions(spark):
    rng = random.Random(0)
    urls = [
        "a.test/" + "".join(rng.choices(string.ascii_lowercase, k=100))
        for _ in range(4530)
    ]
    assert (
        len(
            {
                url[i : i + n]
                for url in urls[30:]
                for n in range(4, 9)
                for i in range(100)
            }
        )
        > 1.8 * 2**20
    )
    urls_by_verdict = {ALLOW: urls[30:3000], BLOCK: urls[3000:] * 3}
    model = url_filter.train(make_labelled_urls(spark, urls_by_verdict))
    eval_urls = urls[:3100]
    assert score_log_ratios(spark, eval_urls, model)[::25] == pytest.approx(
        reference_log_ratios(eval_urls[::25], urls_by_verdict, 7), rel=1e-9
    )
    assert not model.counts.is_small


def test_platt_scaling_recovers_known_parameters():
    ratios = np.linspace(-2, 2, 41)
    probabilities = 1 / (1 + np.exp(-3 * ratios + 1))
    histogram = (
        np.tile(ratios, 2),
        np.repeat([1.0, 0.0], 41),
        1e6 * np.r_[probabilities, 1 - probabilities],
    )
    assert url_filter._fit_platt_scaling(*histogram) == pytest.approx((3, -1), abs=1e-3)


def test_model_classifies_unmatched_urls_and_rules_take_precedence(spark):
    def make_url(domain: str, seed: int, lang: str) -> str:
        return f"https://{domain}/{generate_text(seed, 8, lang).replace(' ', '-')}"

    urls = [make_url("other.test", i, ["aa", "bb"][i % 2]) for i in range(20)] + [
        make_url("good.test", 0, "bb")
    ]
    urls += [make_url("good.test", i, "aa") for i in range(100, 200)] + [
        make_url("bad.test", i, "bb") for i in range(200, 300)
    ]
    urls += [None, None, "", "https://long.test/" + "x" * 300_000]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    result = records(
        url_filter.filter_urls(pages(spark, urls), rules).orderBy("page_id")
    )
    assert [row["verdict"] for row in result[:21]] == [ALLOW, BLOCK] * 10 + [ALLOW]
    assert len(result) == len(urls) and all(
        row["verdict"] and 0 <= row["p_block"] <= 1 for row in result
    )


def test_allows_all_urls_when_no_rule_matches(spark):
    assert (
        rows(
            url_filter.filter_urls(pages(spark, ["http://a.test/", None]), []),
            "verdict",
        )
        == [(ALLOW,)] * 2
    )

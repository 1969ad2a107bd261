import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foreglass.llm import language, queries
from foreglass.llm.tables import read_corpus
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import records, rows


def rank_ngrams(text: str, size: int) -> dict[int, int]:
    counts = Counter()
    for word, word_count in Counter(re.findall(r"[^\W\d_]+", text.lower())).items():
        padded = f" {word} "
        for ngram in (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ):
            ngram_hash = 0
            for character in ngram:
                ngram_hash = (
                    (ngram_hash + ord(character)) * language.HASH_MULTIPLIER % 2**32
                )
            counts[ngram_hash] += word_count * (ngram != " ")
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(+counts, key=lambda g: (-counts[g], g))[:size]
        )
    }


def test_predictions_and_scores_match_reference_out_of_place_distance(spark):
    train_rows = [
        (i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 3)
    ]
    profiles = language.learn_profiles(
        documents(spark, [*train_rows, (None, None, "cc"), (9, "unlabelled")]), size=500
    )
    reference_profiles = {
        lang: rank_ngrams(" ".join(row[1] for row in train_rows if row[2] == lang), 500)
        for lang in ("aa", "bb")
    }

    long_mixed_text = (generate_text(7, 100, "aa") + " ") * 500 + (
        generate_text(8, 100, "bb") + " "
    ) * 1200
    texts = [
        generate_text(20),
        generate_text(20),
        generate_text(21, 9, "bb").upper(),
        "ka",
        "x-7,ö",
        "日本語 😀",
        long_mixed_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "bb") for text in texts])
    )
    result = records(language.identify_language(docs, profiles))
    assert len(result) == len(texts)
    for row in result:
        doc_ranks = rank_ngrams(row["text"], 400)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 500
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(1 - distance / 500 / len(doc_ranks)),
        )

    no_letters_df = language.identify_language(
        documents(spark, [(1, None), (2, ""), (3, "12 + ² 😀")]), profiles
    )
    assert rows(no_letters_df, "lang_pred", "score") == [("und", 0)] * 3


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    texts = pa.array([generate_text(1), "", "a", generate_text(2, 30, "bb")])
    expected = language._count_ngrams(texts, np.arange(4), 4)
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    np.testing.assert_array_equal(
        language._count_ngrams(texts, np.arange(4), 4), expected
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, generate_text(1))])
    assert rows(
        language.identify_language(docs, language.learn_profiles(docs)),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    pairs = rows(result.filter("held_out"), "lang", "lang_pred")
    assert (
        len(pairs) > 200
        and np.mean([actual == predicted for actual, predicted in pairs]) >= 0.98
    )

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foreglass.llm import joins, line_dedup, linking
from foreglass.llm.joins import Lookup
from foreglass.llm.line_dedup import LineMinHash, remove_duplicate_lines
from foreglass.llm.line_shingles import VectorisedLineMinHash
from foreglass.llm.near_duplicates import cluster_near_duplicates
from foreglass.llm.probminhash import (
    ProbMinHash,
    Shingles,
    probability_jaccard,
    signatures,
    weighted_shingles,
)
from foreglass.llm.queries import deduplicated_texts
from foreglass.llm.union_find import Forest
from foreglass.runtime import materialize, create_local_df
from tests.llm.corpus import (
    connected_components,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, rows

parametrize_line_measures = pytest.mark.parametrize(
    "line_measure", [LineMinHash, VectorisedLineMinHash]
)


def word_weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def reference_probability_jaccard(a: dict, b: dict) -> float:
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in a | b]) for weights in (a, b)
    )
    return sum(
        1 / np.maximum(x / a[shingle], y / b[shingle]).sum()
        for shingle in a.keys() & b.keys()
    )


def line_jaccard(line_a: str, line_b: str) -> float:
    a, b = (
        {line[i : i + 8] for i in range(max(1, len(line) - 7))}
        for line in (line_a, line_b)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how):
    facts_df = spark.range(60).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k", "id AS salt"
    )
    lookup_df = spark.range(30).selectExpr("id AS k", "-id AS v")
    assert rows(
        Lookup(lookup_df, "test").join(facts_df, "k", how, spread_by="salt")
    ) == rows(facts_df.join(lookup_df, "k", how))


def test_union_find_merges_chains_and_stars_incrementally(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:19], nodes[1:20]),
        *((nodes[20], leaf) for leaf in nodes[21:50]),
        (nodes[55], nodes[55]),
    ]
    forest = Forest()
    for batch in (edges[::2], edges[1::2]):
        forest = forest.union(create_local_df(spark, batch, "a long, b long"))
    expected = connected_components(60, lambda i, j: (i, j) in edges or (j, i) in edges)
    assert rows(forest.find(spark.range(60), "id", "root")) == list(enumerate(expected))


def test_probability_jaccard_of_weighted_shingles_matches_reference():
    base = generate_text(1, 40)
    texts = [
        base,
        base.upper(),
        replace_random_words(base, 1, 2),
        f"{base} {base} {base[:60]}",
    ]
    texts += ["a b", "a  b\n", "a b c", "", generate_text(2)]
    shingle_sets = weighted_shingles(pa.array(texts), 5)
    for text, shingles in zip(texts, shingle_sets):
        expected = [
            reference_probability_jaccard(word_weights(text), word_weights(other))
            for other in texts
        ]
        assert [
            probability_jaccard(shingles, other) for other in shingle_sets
        ] == pytest.approx(expected)


@pytest.mark.parametrize("n_shingles", [3, 300, 30_000])
def test_signature_match_rate_approximates_probability_jaccard(n_shingles):
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(0, 2**64, n_shingles + 1, np.uint64))
    a, b = (
        Shingles(subset, rng.exponential(size=n_shingles))
        for subset in (hashes[1:], hashes[:-1])
    )
    batch_signatures = signatures([a, b], 4096)
    assert np.mean(batch_signatures[0] == batch_signatures[1]) == pytest.approx(
        probability_jaccard(a, b), abs=0.03
    )
    assert np.array_equal(signatures([b], 4096)[0], batch_signatures[1])


def test_document_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
    base = generate_text(1, 100)
    long_text = generate_text(2, 3000)
    outliers = [replace_random_words(base, seed, 3) for seed in range(10)]
    texts = (
        [base] * 3
        + [replace_random_words(base, seed, 1) for seed in range(20, 35)]
        + outliers
    )
    texts += [replace_random_words(text, 99 + i, 1) for i, text in enumerate(outliers)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 20),
        generate_text(3),
        "Two words",
        "two  WORDS",
        "two",
        None,
        None,
        "",
        " ",
    ]
    weights = list(map(word_weights, texts))
    labels = connected_components(
        len(texts),
        lambda i, j: reference_probability_jaccard(weights[i], weights[j]) >= 0.8,
    )

    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, base), (None, base)])
    )
    sizes = Counter([*labels, 0, 0])
    expected = [
        (None, 0, sizes[0]),
        (0, 0, sizes[0]),
        *((i, label, sizes[label]) for i, label in enumerate(labels)),
    ]
    # Short bands put the outliers in the base text's LSH buckets, where comparing with the hub alone cannot cluster them.
    assert (
        rows(cluster_near_duplicates(docs, ProbMinHash(n_bands=6, band_rows=1)))
        == expected
    )


def test_default_document_bands_have_high_recall_at_threshold(spark):
    pairs = [
        (
            f"{generate_text(i, 84)} {generate_text(-i, 10, 'bb')}",
            f"{generate_text(i, 84)} {generate_text(1000 + i, 10)}",
        )
        for i in range(1, 301)
    ]
    texts_df = create_local_df(
        spark,
        enumerate(text for pair in pairs for text in pair),
        "item long, text string",
    )
    bands = [set(row[1]) for row in rows(ProbMinHash().sign(texts_df), "item", "bands")]
    assert np.mean([bool(a & b) for a, b in zip(bands[::2], bands[1::2])]) >= 0.98
    assert not any(a & b for a, b in zip(bands, bands[2:]))


@parametrize_line_measures
def test_line_similarity_matches_character_shingle_jaccard(spark, line_measure):
    base = generate_text(1, 40)
    lines = [
        base,
        replace_random_words(base, 1, 2),
        base * 3,
        "a",
        "a\0",
        "abcdefg",
        "abcdefgh",
        "abcdefghi",
        "😀é" * 9,
        "😀é" * 4,
    ]
    pairs_df = create_local_df(
        spark, [(a, b) for a in lines for b in lines], "text_a string, text_b string"
    )
    scored_pairs = rows(
        line_measure().compare(pairs_df), "text_a", "text_b", "similarity"
    )
    assert len(scored_pairs) == len(lines) ** 2
    assert [row[2] for row in scored_pairs] == pytest.approx(
        [line_jaccard(a, b) for a, b, _ in scored_pairs]
    )


@parametrize_line_measures
def test_default_line_bands_have_high_recall_at_threshold(spark, line_measure):
    lines = (generate_text(seed, 18 * (1 + seed % 4)) for seed in range(2000))
    pairs = [
        (line, replace_random_words(line, i, 1 + i % 4)) for i, line in enumerate(lines)
    ]
    pairs = [pair for pair in pairs if 0.8 <= line_jaccard(*pair) < 0.83]
    texts_df = create_local_df(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "item long, text string",
    )
    bands = [set(row[1]) for row in rows(line_measure().sign(texts_df))]
    assert (
        len(pairs) > 150
        and np.mean([bool(a & b) for a, b in zip(bands[::2], bands[1::2])]) >= 0.98
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_line_minhash_is_exact_and_few_lines_need_full_scan(
    spark, monkeypatch, broadcast_bytes
):
    texts = [generate_text(seed, 1 + seed) for seed in range(200)] + [
        generate_text(1, 3000),
        "a",
        "-" * 900,
        "😀é" * 400,
    ]
    lines_df = create_local_df(spark, [*enumerate(texts)] * 2, "item long, text string")
    hashes_df = lines_df.selectExpr(
        "item", "encode(text, 'UTF-16BE') AS bytes"
    ).selectExpr(
        "item",
        "bytes",
        "explode(sequence(1, greatest(1, length(bytes) - 15), 2)) AS start",
    )
    mask_rng = random.Random(1)

    def min_hash_sql(row: int) -> str:
        return f"shiftright(min(shiftleft(hash, {13 * row}) ^ {mask_rng.getrandbits(64) - 2**63}L), 40)"

    bands = [
        F.expr(f"xxhash64({band}, {', '.join(map(min_hash_sql, range(4)))})")
        for band in range(10)
    ]
    hashes_df = hashes_df.withColumn(
        "hash", F.expr("xxhash64(substring(bytes, start, 16))")
    )
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_and_count)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert rows(LineMinHash().sign(lines_df)) == rows(
        hashes_df.groupBy("item").agg(F.array(*bands).alias("bands"))
    )
    n_first_pass, n_full_scan = row_counts
    assert n_first_pass == len(texts) and 2 <= n_full_scan < len(texts) / 10


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_long_repetitive_line_is_deduplicated_against_short_version(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark,
        [
            (1, "ab" * 5),
            (2, f"{'ab' * 500}\nkept"),
            (None, "ab" * 300),
            (None, "other"),
        ],
    )
    result = rows(remove_duplicate_lines(docs), "text", "n_removed_lines")
    assert result == [("", 1), ("ab" * 5, 0), ("kept", 1), ("other", 0)]


def test_line_dedup_runs_no_python_on_executors(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    for module in (joins, line_dedup):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    line = generate_text(1)
    documents(spark, [(1, line), (2, replace_random_words(line, 1, 1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(
        explain_and_materialize(deduplicated_texts(spark, str(tmp_path)), "result")
    ) == [(1, line, 0), (2, "", 1)]
    plans = capsys.readouterr().out
    assert "array_intersect" in plans and not any(
        name in plans for name in ("Python", "Arrow", "Pandas")
    )


@parametrize_line_measures
def test_keeps_first_line_of_each_cluster(spark, monkeypatch, line_measure):
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
    base = generate_text(1, 50)
    long_line = generate_text(2, 20_000)
    outliers = [replace_random_words(base, seed, 4) for seed in range(8)]
    texts = [
        f"{replace_random_words(base, 20 + i, 1)}\n\n{generate_text(30 + i, 9)}\n{outlier}"
        for i, outlier in enumerate(outliers)
    ]
    texts += [
        replace_random_words(outlier, 50 + i, 1) for i, outlier in enumerate(outliers)
    ]
    texts += [
        f" {base.upper()}\r\nOk.\nok.\n \n \nOk!",
        long_line,
        replace_random_words(long_line, 1, 99),
    ]
    texts += ["😀é" * 9 + "\n" + "😀é" * 8, ""]
    lines = [(i, line) for i, text in enumerate(texts) for line in text.split("\n")]
    normalised = [line.strip().lower() for _, line in lines]

    def are_similar(i: int, j: int) -> bool:
        return (
            bool(normalised[i])
            and abs(len(normalised[i]) - len(normalised[j])) < 9999
            and line_jaccard(normalised[i], normalised[j]) >= 0.8
        )

    unique_lines = [
        lines[n]
        for n, label in enumerate(connected_components(len(lines), are_similar))
        if label == n
    ]
    expected = [
        "\n".join(line for doc_id, line in unique_lines if doc_id == i)
        for i in range(len(texts))
    ]

    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "Ok."), (99, None)])
    )
    result = records(
        remove_duplicate_lines(docs, line_measure(n_bands=6, band_rows=1)).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in result] == ["", expected[0], *expected, None]
    assert (
        sum(row["n_removed_lines"] for row in result)
        == len(lines) - len(unique_lines) + 1
    )
    assert all(row["Key"] == row["positions"] == "extra" for row in result)


@parametrize_line_measures
@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_null_and_blank_documents_are_unchanged(spark, line_measure, texts):
    result = remove_duplicate_lines(
        documents(spark, list(enumerate(texts))), line_measure()
    )
    assert rows(result, "doc_id", "text", "n_removed_lines") == [
        (i, text, 0) for i, text in enumerate(texts)
    ]


def test_shingle_sets_are_built_outside_generate_nodes_to_allow_codegen(spark, capsys):
    pairs_df = spark.range(1).selectExpr("string(id) AS text_a", "hex(id) AS text_b")
    LineMinHash().compare(pairs_df).explain()
    plan_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "array_distinct" in node
    ]
    assert len(plan_nodes) == 2 and not any(
        "Generate" in node or "sequence" in node for node in plan_nodes
    )


def test_line_dedup_ignores_leading_and_trailing_padding(spark):
    padded = [line for pad_char in " \t\r" for line in (f"{pad_char}a", f"a{pad_char}")]
    result = remove_duplicate_lines(
        documents(spark, [(1, "\n".join(["a", *padded, "\fa", "a b"]))])
    )
    assert rows(result, "text", "n_removed_lines") == [("a\n\fa\na b", len(padded))]


@parametrize_line_measures
def test_line_positions_are_materialized_only_for_duplicate_candidates(
    spark, monkeypatch, line_measure
):
    row_counts = {}

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts[purpose] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_and_count)
    line = generate_text(1, 100)
    unique_lines = [generate_text(seed) for seed in range(2, 30)]
    texts = [
        line,
        replace_random_words(line, 1, 1),
        "twice\ntwice",
        "Home",
        "HOME",
        *unique_lines,
    ]
    result = remove_duplicate_lines(
        documents(spark, list(enumerate(texts))), line_measure()
    )
    assert rows(result, "doc_id", "text") == list(
        enumerate([line, "", "twice", "Home", "", *unique_lines])
    )
    assert row_counts["line-places"] == 6

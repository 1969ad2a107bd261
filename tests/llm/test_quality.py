import math

import numpy as np
import pytest

from foreglass.llm import quality, queries
from foreglass.llm.tables import read_corpus
from foreglass.runtime import create_local_df
from tests import brute_force
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import records, rows


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (i, generate_text(i) if i % 2 else make_low_quality_text(i)) for i in range(80)
    ] + [(80, None), (81, ""), (None, "no id")]
    labels = [(i, i % 2) for i in range(82)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (7, 2),
        (None, 1),
        (999, 1),
    ]
    return documents(spark, docs + docs[:3]), create_local_df(
        spark, labels, "doc_id long, quality int"
    )


def test_optimiser_updates_match_reference_ftrl_proximal():
    optimiser = quality.FtrlOptimiser(alpha=0.3, beta=1.0, l1=0.2, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.1)
        )

    for _ in range(60):
        indices, values, label = (
            rng.choice(6, 3, replace=False),
            rng.random(3),
            rng.integers(2),
        )
        optimiser.update(*state, indices, values, label)
        p = 1 / (
            1 + math.exp(-sum(reference_weight(i) * x for i, x in zip(indices, values)))
        )
        for i, gradient in zip(indices, (p - label) * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * reference_weight(i)
            n[i] += gradient**2
    assert optimiser.weights(*state) == pytest.approx(
        [reference_weight(i) for i in range(6)]
    )


def test_scores_unseen_and_edge_case_texts_independently_without_truncation(
    spark, examples
):
    weights = quality.train(*examples)
    low_quality_with_clean_prefix = (
        generate_text(103, 500) + (" " + make_low_quality_text(104)) * 3000
    )
    texts = [
        generate_text(100),
        generate_text(100),
        make_low_quality_text(101),
        low_quality_with_clean_prefix,
        None,
        "",
        " \n",
    ]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    scored = records(quality.score(docs, weights).orderBy("doc_id"))
    assert [row["predicted"] for row in scored[:4]] == [1, 1, 0, 0] and scored[0][
        "score"
    ] == scored[1]["score"]
    assert [row["score"] for row in scored[4:]] == pytest.approx(
        [1 / (1 + math.exp(-weights[0]))] * 3
    )


def test_training_on_capped_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    single_partition, multi_partition = (
        quality.train(docs.repartition(n), labels, max_examples=20, n_passes=1)
        for n in (1, 5)
    )
    assert single_partition.any() and np.array_equal(single_partition, multi_partition)


def test_weights_are_zero_without_matching_labels(examples):
    docs, labels = examples
    assert not quality.train(docs, labels.filter("doc_id > 100")).any()


def test_accuracy_and_auc_on_held_out_documents(spark, sample_dir):
    result = queries.quality_scores(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    labels, scores, predicted = np.array(
        rows(result.filter("held_out"), "quality", "score", "predicted")
    ).T
    assert np.array_equal(predicted, scores >= 0.7)
    assert (
        np.mean(labels == predicted) >= 0.97 and brute_force.auc(labels, scores) >= 0.98
    )


def test_training_pass_collects_one_state_regardless_of_shard_count(
    examples, monkeypatch
):
    df_class, collected_bytes = type(examples[0]), []
    original_collect = df_class.collect

    def collect_and_record_size(df):
        collected_rows = original_collect(df)
        if "state" in df.columns:
            collected_bytes.append(sum(len(row.state) for row in collected_rows))
        return collected_rows

    monkeypatch.setattr(df_class, "collect", collect_and_record_size)
    weights = quality.train(*examples, n_features=1001, n_passes=1, n_shards=4)
    assert weights.any() and collected_bytes == [2 * weights.nbytes]

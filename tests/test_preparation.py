import math
from collections import Counter

import pytest

from foreglass.operators import sampling
from foreglass.operators.features import FeatureEncoder
from foreglass.plans import preparation, steps
from foreglass.plans.preparation_sql import SCAN_LABELLED_CSV
from foreglass.runtime import create_local_df
from foreglass.sources.store import Store
from tests.support import query_sql, rows


def make_labelled_pairs(labels):
    return [(i, 0, 0, 0, 0, "x", None, label) for i, label in enumerate(labels)]


@pytest.mark.parametrize("local_limit", [100, 1])
def test_categories_are_ranked_by_frequency_then_by_code_point(spark, out, local_limit):
    train_values = [None, "z", "z", "é", "a", "c", "c", "B"]
    train_df = create_local_df(
        spark, [(v, "same", 1.5) for v in train_values], "t string, u string, n double"
    )
    FeatureEncoder.fit(train_df, train_df.columns, local_limit).save(out)

    test_values = ["c", "z", "B", "a", "é", "new", None]
    test_df = create_local_df(
        spark,
        [(i, v, "same") for i, v in enumerate(test_values)],
        "n int, t string, u string",
    )
    assert rows(FeatureEncoder.load(spark, out).encode(test_df)) == [
        (i, min(i, 5), 0) for i in range(7)
    ]


def test_encoder_assembles_numeric_features_unchanged(spark):
    df = create_local_df(spark, [(1, 2.0)], "`a-1` int, b double")
    vector = FeatureEncoder.fit(df, ["b", "a-1"]).assemble(df).first().features
    assert vector.toArray().tolist() == [2.0, 1.0]


@pytest.mark.parametrize(
    ("labels", "n_kept"),
    [
        ([0] * 7 + [1] * 3 + [2, None], 3),
        ([1] * 7 + [0], 1),
        ([0, 1] * 4, 4),
        ([0] * 5, 0),
    ],
)
def test_balancing_downsamples_to_minority_class_size(
    spark, inputs, out, labels, n_kept
):
    inputs.add("residue_pairs", make_labelled_pairs(labels))
    result = rows(preparation.balance_classes(spark, inputs.dir, out))
    assert len(result) == labels.count(0) + labels.count(1)
    assert Counter(label for _, label, kept in result if kept) == Counter(
        {0: n_kept, 1: n_kept}
    )
    assert rows(Store(spark, out).read("balanced")) == [
        make_labelled_pairs(labels)[i] for i, _, kept in result if kept
    ]


@pytest.mark.parametrize(
    "rule", [sampling.within_class_limit, sampling.within_class_share]
)
def test_sampling_is_uniform_and_depends_only_on_key_and_seed(spark, rule):
    df = spark.range(20_000).selectExpr("id", "int(id % 10 = 0) AS label")

    def sample_ids(source_df, seed):
        return [
            row[0]
            for row in rows(
                source_df.filter(rule(source_df, "label", ["id"], seed=seed)), "id"
            )
        ]

    selected_ids = sample_ids(df, 0)
    assert selected_ids == sample_ids(df.repartition(3), 0) != sample_ids(df, 1)
    assert sum(i % 10 == 0 for i in selected_ids) == 2000
    bucket_counts = Counter(i // 2000 for i in selected_ids if i % 10)
    assert all(
        abs(bucket_counts[bucket] - 200) <= 5 * math.sqrt(200) for bucket in range(10)
    )


@pytest.mark.parametrize(("labels", "kept"), [([0, 1] * 20, True), ([1] * 5, False)])
def test_approx_balancing_keeps_balanced_input_and_drops_single_class_input(
    spark, inputs, labels, kept
):
    inputs.add("residue_pairs", make_labelled_pairs(labels))
    assert rows(preparation.approx_balance_classes(spark, inputs.dir), "kept") == [
        (kept,)
    ] * len(labels)


def test_sample_per_class_keeps_entire_class_below_limit(spark, inputs):
    inputs.add("residue_pairs", make_labelled_pairs([0] * 9 + [1] * 2 + [None]))
    assert (
        rows(steps.sample_per_class(spark, inputs.dir, limit=4), "label")
        == [(0,)] * 4 + [(1,)] * 2
    )
    assert (
        rows(steps.balanced_examples(spark, inputs.dir), "label")
        == [(0,)] * 2 + [(1,)] * 2
    )


def test_cap_rows_keeps_lowest_ids(spark, sample_dir):
    expected = query_sql(
        "SELECT pair_id FROM residue_pairs ORDER BY 1 LIMIT 12345", sample_dir
    )[0].to_pylist()
    assert [
        row[0] for row in rows(preparation.cap_rows(spark, sample_dir, limit=12345))
    ] == expected


def test_split_is_three_to_one_and_independent_of_other_rows(
    spark, sample_dir, inputs, out
):
    split = rows(preparation.train_test_split(spark, sample_dir, out))
    for label in (0, 1, None):
        subsets = [row[2] for row in split if row[1] == label]
        assert abs(subsets.count("train") - 0.75 * len(subsets)) <= 2.5 * math.sqrt(
            len(subsets)
        )
    for name in ("train", "test"):
        assert rows(Store(spark, out).read(name), "pair_id") == [
            row[:1] for row in split if row[2] == name
        ]
    inputs.add(
        "residue_pairs",
        query_sql("FROM residue_pairs ORDER BY pair_id DESC LIMIT 500", sample_dir),
    )
    assert rows(preparation.train_test_split(spark, inputs.dir)) == split[-500:]


def test_training_sets_are_encoded_balanced_and_stored(spark, sample_dir, out):
    scanned = [
        tuple(row.values())
        for row in query_sql(SCAN_LABELLED_CSV, sample_dir).to_pylist()
    ]
    valid_rows = sorted(row for row in scanned if None not in row and row[-1] in (0, 1))
    frequency = Counter(row[7] for row in valid_rows)
    rank = sorted(
        frequency, key=lambda category: (-frequency[category], category)
    ).index

    prepared = rows(preparation.prepare_training_sets(spark, sample_dir, out))
    assert [row[:4] for row in prepared] == [
        (*r[:2], r[9], [*r[3:7], rank(r[7]), r[8]]) for r in valid_rows
    ]
    sizes = Counter((row[2], row[4]) for row in prepared)
    n_minority = min(Counter(r[9] for r in valid_rows).values())
    for label in (0, 1):
        assert sizes[label, "train"] + sizes[label, "test"] == n_minority
        assert abs(sizes[label, "train"] - 0.75 * n_minority) <= 2.5 * math.sqrt(
            n_minority
        )

    version = Store(spark, out).latest()
    stored = sorted(
        (row.label, row.features.toArray().tolist())
        for row in version.read("test").collect()
    )
    assert stored == sorted(row[2:4] for row in prepared if row[4] == "test")
    assert version.read("records").filter(
        "part = 'quarantine' AND text <> ''"
    ).count() == len(scanned) - len(valid_rows)
    assert FeatureEncoder.load(spark, version.path("encoder")).sizes == {
        "predsa_r1_m2": len(frequency)
    }

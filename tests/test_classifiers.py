import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from foreglass.operators import tuning
from foreglass.operators.classifiers import Classifier, Grid, with_score
from foreglass.plans import experiments, scoring, steps
from foreglass.plans.preparation import read_usable_pairs
from foreglass.plans.preparation_sql import SCAN_LABELLED_CSV
from foreglass.sources.labelled import FEATURES, LABEL, PAIR_KEY
from foreglass.sources.store import Store
from tests import brute_force
from tests.support import query_sql, records, rows

USABLE_PAIRS_SQL = "FROM residue_pairs WHERE class_label IN (0, 1) AND COLUMNS(*) IS NOT NULL ORDER BY pair_id"


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    with tuning.training_data(
        read_usable_pairs(spark, sample_dir), FEATURES, LABEL, PAIR_KEY
    ) as prepared:
        yield prepared


def encode_features(pairs: list[dict], usable_pairs: list[dict]) -> np.ndarray:
    counts = Counter(row["predsa_r1_m2"] for row in usable_pairs)
    category_index = {
        category: i
        for i, category in enumerate(
            sorted(counts, key=lambda category: (-counts[category], category))
        )
    }
    encoded = [
        row
        | {"predsa_r1_m2": category_index.get(row["predsa_r1_m2"], len(category_index))}
        for row in pairs
    ]
    return np.array([[row[name] for name in FEATURES] for row in encoded], float)


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, penalty: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Fit elastic net logistic regression using proximal gradient descent on standardised features."""
    stddev = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    x_scaled = (x - x.mean(axis=0)) / stddev
    scaled_weights = np.zeros(x.shape[1])
    intercept = 0.0
    for _ in range(2500):
        residuals = 1 / (1 + np.exp(-intercept - x_scaled @ scaled_weights)) - y
        intercept -= 2 * residuals.mean()
        scaled_weights -= 2 * (
            residuals @ x_scaled / len(y)
            + penalty * (1 - l1_ratio) * scaled_weights / 2
        )
        scaled_weights = np.sign(scaled_weights) * np.maximum(
            np.abs(scaled_weights) - 2 * penalty * l1_ratio, 0
        )
    return (
        intercept - (scaled_weights / stddev) @ x.mean(axis=0),
        scaled_weights / stddev,
    )


def elastic_net_objective(x, y, penalty, l1_ratio, intercept, weights) -> float:
    logits = intercept + x @ weights
    scaled_weights = weights * x.std(axis=0, ddof=1)
    return np.mean(np.logaddexp(0, logits) - y * logits) + penalty * np.sum(
        l1_ratio * np.abs(scaled_weights)
        + (1 - l1_ratio) * scaled_weights * scaled_weights / 4
    )


def test_grid_rejects_unknown_algorithm_and_missing_params():
    with pytest.raises(ValueError, match="Unknown algorithm"):
        Grid("nearest_neighbours", k=[1])
    with pytest.raises(ValueError, match="trees and depth"):
        Grid("random_forest", trees=[4])


def test_naive_bayes_rejects_negative_features(data):
    with pytest.raises(ValueError, match="negative"):
        tuning.tune(experiments.BAYES_GRID, data)


@pytest.mark.parametrize(
    "grid",
    [experiments.FOREST_GRID, experiments.LOGISTIC_GRID],
    ids=lambda grid: grid.algorithm,
)
def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, grid):
    session = spark.newSession()
    session.range(3).observe(Observation(), F.count("*")).collect()
    train_df = session.range(40).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("id div 20 AS label")
    )
    scores = rows(
        with_score(grid.fit(grid.points[0], train_df), train_df), "label", "score"
    )
    assert len(scores) == 40 and scores[0][1] < 0.5 < scores[-1][1]


def test_select_best_params_breaks_ties_by_grid_order():
    assert tuning.select_best_params(experiments.BAYES_GRID, [0.7, 0.9, 0.9]) == (1.0,)
    assert tuning.select_best_params(experiments.BAYES_GRID, [None] * 3) == (0.1,)


def test_validation_aucs_match_independently_fitted_forests(data):
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    )
    forests = [
        RandomForestClassifier(numTrees=n, maxDepth=d, seed=1)
        for n, d in experiments.FOREST_GRID.points
    ]
    expected = [
        auc_evaluator.evaluate(forest.fit(data.fitting).transform(data.validation))
        for forest in forests
    ]
    assert tuning.validate(experiments.FOREST_GRID, data) == pytest.approx(expected)


def test_grid_is_parsed_from_string():
    grid = Grid.parse("random_forest:trees=4,8:depth=2:seed=7")
    assert (grid.points, grid.fixed) == ([(4, 2), (8, 2)], {"seed": 7})
    assert grid.trying(trees=(), depth=[1]).points == [(4, 1), (8, 1)]
    with pytest.raises(ValueError, match="for nothing else"):
        Grid.parse("random_forest:trees=4:depth=2:seed=1,2")


@pytest.mark.parametrize("n_rows", [30, 400])
def test_high_cardinality_feature_uses_categorical_split(spark, inputs, n_rows):
    pairs = [
        (i, 0, 0, 0, 0, f"c{i % 40:02d}", 0, i % 2 if i < n_rows else 0)
        for i in range(max(n_rows, 40))
    ]
    usable_df = read_usable_pairs(spark, inputs.add("residue_pairs", pairs).dir)
    with tuning.training_data(usable_df, FEATURES, LABEL, PAIR_KEY) as prepared:
        stump = experiments.BOOSTING_GRID.fit((1, 1), prepared.train)
        assert "feature 4 in {" in stump.toDebugString
        assert all(
            label == (score > 0.5)
            for label, score in rows(
                with_score(stump, prepared.train), "label", "score"
            )
        )


@pytest.mark.parametrize("seed", range(4))
def test_all_rows_are_scored_when_minority_class_has_one_row(spark, inputs, out, seed):
    inputs.add(
        "residue_pairs",
        [(i, i, 0, 0, 0, "xyz"[i % 3], 0, int(i == 7)) for i in range(41)],
    )
    scored = records(
        experiments.tuned_random_forest(
            spark, inputs.dir, out, seed, trees=[4], depth=[1]
        )
    )
    assert len(scored) == 41 and all(0 <= row["score"] <= 1 for row in scored)
    version = Store(spark, out).latest()
    assert rows(version.read("run/candidates")) == [(4, 1, None)]
    assert (
        Classifier.load(spark, version.path("run/classifier"))
        .score(read_usable_pairs(spark, inputs.dir))
        .count()
        == 41
    )


def test_smoothing_report_aucs_match_reference_naive_bayes(spark, sample_dir, data):
    usable_pairs = query_sql(USABLE_PAIRS_SQL, sample_dir).to_pylist()
    x, y = encode_features(usable_pairs, usable_pairs), np.array(
        [row[LABEL] for row in usable_pairs]
    )
    x -= x.min(axis=0)
    ids = [row["pair_id"] for row in usable_pairs]
    fit_mask, validation_mask = (
        np.isin(ids, rows(split_df, "pair_id"))
        for split_df in (data.fitting, data.validation)
    )
    assert not (fit_mask & validation_mask).any()

    report = rows(experiments.smoothing_report(spark, sample_dir))
    for smoothing, n_validation, auc, is_chosen in report:
        totals = [
            x[fit_mask & (y == label)].sum(axis=0) + smoothing for label in (0, 1)
        ]
        weights = np.log(totals[1] / totals[1].sum()) - np.log(
            totals[0] / totals[0].sum()
        )
        assert auc == pytest.approx(
            brute_force.auc(y[validation_mask], x[validation_mask] @ weights), abs=1e-4
        )
        assert n_validation == validation_mask.sum() and (
            not is_chosen or auc == max(row[2] for row in report)
        )


def test_metrics_match_stored_predictions_for_all_algorithms(spark, sample_dir, out):
    comparison = records(experiments.compare_algorithms(spark, sample_dir, out))
    assert len({row["algorithm"] for row in comparison}) == 4
    for row in comparison:
        run = f"run_{row['run_id']}"
        labels, scores = np.array(
            rows(Store(spark, out).read(f"{run}/predictions"), "label", "score")
        ).T
        assert (
            row["auc"] == pytest.approx(brute_force.auc(labels, scores))
            and row["auc"] >= 0.78
        )
        assert row["accuracy"] == pytest.approx(np.mean(labels == (scores > 0.5)))
        positive_metrics = (
            Store(spark, out).read(f"{run}/class_metrics").filter("label = 1").first()
        )
        assert positive_metrics.precision == pytest.approx(labels[scores > 0.5].mean())
        assert positive_metrics.recall == pytest.approx(
            (scores[labels == 1] > 0.5).mean()
        )


def test_fitted_forests_match_grid_tree_count_and_depth(data):
    grid = Grid("random_forest", trees=[2, 3], depth=[1, 3])
    assert [
        (len(m.trees), max(tree.depth for tree in m.trees))
        for m in grid.fit_all(data.fitting)
    ] == grid.points


def test_accuracy_and_auc_match_mllib(data):
    model = experiments.FOREST_GRID.fit((4, 2), data.train)
    result = tuning.evaluate(with_score(model, data.test), data.n_test)
    predictions_df = model.transform(data.test)
    accuracy_evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    assert result.accuracy == pytest.approx(accuracy_evaluator.evaluate(predictions_df))
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    )
    assert result.auc == pytest.approx(auc_evaluator.evaluate(predictions_df))


def test_feature_vectors_preserve_feature_order(spark, tiny_dir):
    usable_pairs = query_sql(USABLE_PAIRS_SQL, tiny_dir).to_pylist()
    assert [
        row[1] for row in rows(steps.feature_vectors(spark, tiny_dir))
    ] == encode_features(usable_pairs, usable_pairs).tolist()


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (experiments.tuned_random_forest, 0.79),
        (experiments.tuned_logistic_regression, 0.83),
        (experiments.tuned_boosted_trees, 0.78),
        (experiments.tuned_naive_bayes, 0.82),
    ],
)
def test_tuned_classifier_meets_min_auc_reports_metrics_and_reloads(
    spark, sample_dir, out, job, floor
):
    scored = rows(job(spark, sample_dir, out))
    assert [row[0] for row in scored] == query_sql(USABLE_PAIRS_SQL, sample_dir)[
        0
    ].to_pylist()
    class_counts = Counter(
        label for _, label, subset, *_ in scored if subset != "spare"
    )
    assert class_counts[0] == class_counts[1] == sum(row[1] for row in scored)
    assert all(prediction == (score > 0.5) for _, _, _, score, prediction, *_ in scored)

    version = Store(spark, out).latest()
    _, labels, _, scores, predictions, *_ = zip(
        *(row for row in scored if row[2] == "test")
    )
    ((accuracy, auc),) = rows(version.read("metrics"))
    assert auc == pytest.approx(brute_force.auc(labels, scores)) and auc >= floor
    assert accuracy == pytest.approx(np.mean(np.equal(labels, predictions)))
    candidates = {row[:-1]: row[-1] for row in rows(version.read("run/candidates"))}
    assert {candidates[row[5:]] for row in scored} == {max(candidates.values())}
    rescored_df = Classifier.load(spark, version.path("run/classifier")).score(
        read_usable_pairs(spark, sample_dir)
    )
    assert rows(rescored_df, "pair_id", "score") == [(row[0], row[3]) for row in scored]


@pytest.mark.parametrize(
    "job",
    [
        scoring.train_random_forest,
        scoring.train_boosted_trees,
        scoring.train_logistic_regression,
        scoring.train_naive_bayes,
    ],
)
def test_saved_classifier_meets_min_auc_on_test_set_and_pair_files(
    spark, sample_dir, out, job
):
    assert (
        brute_force.auc(*zip(*rows(job(spark, sample_dir, out), LABEL, "score")))
        >= 0.78
    )
    parsed_rows = query_sql(SCAN_LABELLED_CSV, sample_dir).to_pylist()
    labels = {(row["file_id"], row["record_no"]): row[LABEL] for row in parsed_rows}
    scored = rows(
        scoring.score_pair_files(spark, sample_dir, out).filter("status = 'scored'")
    )
    assert (
        brute_force.auc([labels[row[:2]] for row in scored], [row[3] for row in scored])
        >= 0.78
    )


def test_all_runs_are_compared_on_same_test_set(spark, sample_dir, out):
    comparison = records(experiments.classifier_comparison(spark, sample_dir, out))
    version = Store(spark, out).latest()
    assert [
        row["run_id"]
        for row in records(version.read("comparison"))
        if row["seconds"] > 0
    ] == [1, 2, 3, 4, 5, 6]
    test_sets = set()
    for row in comparison:
        grid = experiments.RUN_GRIDS[row["run_id"]]
        predictions_df = version.read(f"run_{row['run_id']}/predictions")
        assert (
            row["algorithm"] == grid.algorithm
            and (row["param_1"], row["param_2"]) in grid.points
        )
        assert row["accuracy"] >= 0.65 and row["auc"] >= 0.75
        assert row["auc"] == pytest.approx(
            brute_force.auc(*zip(*rows(predictions_df, "label", "score")))
        )
        test_sets.add(tuple(rows(predictions_df, "file_id", "record_no")))
    assert [len(keys) for keys in test_sets] == [comparison[0]["n_test"]]


def test_grid_report_is_independent_of_row_order_and_file_layout(
    spark, sample_dir, inputs
):
    shuffled = query_sql("FROM residue_pairs ORDER BY hash(pair_id)", sample_dir)
    inputs.add("residue_pairs", shuffled[:7000]).add("residue_pairs", shuffled[7000:])
    runs = {run_id: experiments.RUN_GRIDS[run_id] for run_id in (1, 3, 5)}
    report = rows(experiments.tuning_grid_report(spark, sample_dir, runs=runs))
    assert report == rows(experiments.tuning_grid_report(spark, inputs.dir, runs=runs))
    assert (
        len(report) == 27
        and sum(len(grid.points) for grid in experiments.RUN_GRIDS.values()) == 68
    )
    for run_id in runs:
        aucs = [(row[-2], row[-1]) for row in report if row[0] == run_id]
        assert [auc for auc, is_chosen in aucs if is_chosen] == [max(aucs)[0]] and max(
            aucs
        )[0] >= 0.78


@pytest.mark.parametrize("repeats", [False, True])
def test_logistic_coefficients_minimise_elastic_net_objective(
    spark, tiny_dir, inputs, repeats
):
    low_cardinality_select = "SELECT pair_id, 3, sign(pssm_central_0_q), sign(pssm_r2_m1_c), 0, predsa_r1_m2, 1, class_label"
    inputs.add(
        "residue_pairs",
        zip(
            *query_sql(
                f"{low_cardinality_select * repeats} {USABLE_PAIRS_SQL}", tiny_dir
            )
            .to_pydict()
            .values()
        ),
    )
    usable_pairs = query_sql(USABLE_PAIRS_SQL, inputs.dir).to_pylist()
    x = encode_features(usable_pairs, usable_pairs)
    y = np.array([row[LABEL] for row in usable_pairs])
    fits = rows(experiments.logistic_coefficients(spark, inputs.dir))
    assert len(fits) == 9
    for penalty, l1_ratio, intercept, weights, objective in fits:
        best_intercept, best_weights = fit_elastic_net(x, y, penalty, l1_ratio)
        assert objective == pytest.approx(
            elastic_net_objective(
                x, y, penalty, l1_ratio, best_intercept, best_weights
            ),
            abs=1e-10,
        )
        assert objective == pytest.approx(
            elastic_net_objective(
                x, y, penalty, l1_ratio, intercept, np.array(weights)
            ),
            abs=1e-10,
        )
        assert weights == pytest.approx(best_weights, abs=1e-5)


def test_unlabelled_rows_are_scored_by_model_trained_on_labelled_rows(
    spark, sample_dir
):
    usable_pairs = query_sql(USABLE_PAIRS_SQL, sample_dir).to_pylist()
    intercept, weights = fit_elastic_net(
        encode_features(usable_pairs, usable_pairs),
        np.array([row[LABEL] for row in usable_pairs]),
        0.001,
        0.2,
    )
    unlabelled = query_sql(
        "FROM residue_pairs WHERE class_label IS NULL ORDER BY pair_id", sample_dir
    ).to_pylist()
    probabilities = 1 / (
        1 + np.exp(-intercept - encode_features(unlabelled, usable_pairs) @ weights)
    )
    seen_categories = {row["predsa_r1_m2"] for row in usable_pairs} | {None}

    scored = rows(experiments.score_unlabelled_pairs(spark, sample_dir))
    assert [row[:2] for row in scored] == [
        (row["pair_id"], row["predsa_r1_m2"] not in seen_categories)
        for row in unlabelled
    ]
    for (_, _, score), row, probability in zip(scored, unlabelled, probabilities):
        has_all_features = all(row[name] is not None for name in FEATURES)
        assert score == (
            pytest.approx(probability, rel=1e-6) if has_all_features else None
        )


def test_class_balancing_increases_true_and_false_positives(spark, sample_dir):
    result = {
        row["variant"]: row
        for row in records(experiments.balancing_effect(spark, sample_dir))
    }
    natural = result["natural"]
    balanced = result["balanced"]
    labels = query_sql(USABLE_PAIRS_SQL, sample_dir)[LABEL].to_pylist()
    assert (
        sum(natural[name] for name in ("n_train", "tp", "fp", "tn", "fn"))
        == natural["n_usable"]
        == len(labels)
    )
    assert (
        balanced["tp"] + balanced["fn"]
        == natural["tp"] + natural["fn"]
        == sum(labels) - balanced["n_train"] / 2
    )
    assert balanced["tp"] > natural["tp"] and balanced["fp"] > natural["fp"]
    assert min(natural["auc"], balanced["auc"]) >= 0.82


def test_exported_trees_reproduce_model_scores(spark, sample_dir, out):
    ensembles = defaultdict(lambda: defaultdict(dict))
    for node in records(experiments.tree_ensemble_report(spark, sample_dir, out)):
        ensembles[node["algorithm"]][node["tree_no"]][node["node_id"]] = node

    def find_leaf(tree, row):
        node = tree[0]
        while node["kind"] == "split":
            value = row[node["feature"]]
            go_left = (
                value <= node["threshold"]
                if node["left_categories"] is None
                else value in node["left_categories"]
            )
            node = tree[node["left_child" if go_left else "right_child"]]
        return node

    pairs = query_sql(USABLE_PAIRS_SQL, sample_dir).to_pylist()
    assert ensembles.keys() == {"random_forest", "boosted_trees"}
    for algorithm, trees in ensembles.items():
        classifier = Classifier.load(spark, Store(spark, out).latest().path(algorithm))
        for row, (_, score) in zip(
            pairs,
            rows(
                classifier.score(read_usable_pairs(spark, sample_dir)),
                "pair_id",
                "score",
            ),
        ):
            weighted_sum = sum(
                node["tree_weight"] * node["value"]
                for node in (find_leaf(tree, row) for tree in trees.values())
            )
            expected = (
                weighted_sum / len(trees)
                if algorithm == "random_forest"
                else 1 / (1 + math.exp(-2 * weighted_sum))
            )
            assert math.isclose(score, expected)


@pytest.mark.parametrize(
    "job",
    [
        experiments.tuned_naive_bayes,
        experiments.logistic_coefficients,
        experiments.naive_bayes_scores,
    ],
)
def test_single_class_input_returns_no_rows(spark, inputs, job):
    inputs.add("residue_pairs", [(i, i, 0, 0, 0, "x", 0, 1) for i in range(20)])
    assert rows(job(spark, inputs.dir)) == []

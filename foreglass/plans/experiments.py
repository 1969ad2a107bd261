"""Tune, compare and apply classifiers. Results are empty unless the training data contains both classes."""

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.randomness import DEFAULT_SEED
from foreglass.operators import sampling, tuning
from foreglass.operators.classifiers import (
    NODE_SCHEMA,
    Classifier,
    Grid,
    predicted_class,
    tree_nodes,
    with_score,
)
from foreglass.operators.features import FeatureEncoder, is_trainable
from foreglass.operators.logistic import fit_elastic_nets
from foreglass.operators.metrics import class_metrics
from foreglass.plans.preparation import (
    feature_columns,
    store_examples,
    store_named_examples,
    read_usable_pairs,
)
from foreglass.runtime import (
    map_in_parallel,
    materialize,
    create_local_df,
    repartition_if_small,
    run_in_parallel,
)
from foreglass.sources.labelled import FEATURES, LABEL, PAIR_KEY, RECORD_KEY
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table

# Hyperparameter grids for the six comparison runs, keyed by run id.
RUN_GRIDS = {
    1: Grid("random_forest", trees=[4, 8, 16], depth=[1, 2, 4]),
    2: Grid("random_forest", trees=[8, 16, 32, 64], depth=[1, 2, 4, 8]),
    3: Grid(
        "logistic_regression",
        {"maxIter": 100},
        penalty=[0.1, 0.01, 0.001],
        mix=[0.2, 0.4, 0.6],
    ),
    4: Grid(
        "logistic_regression",
        {"maxIter": 150},
        penalty=[0.15, 0.015, 0.0015],
        mix=[0.3, 0.6, 0.9],
    ),
    5: Grid("boosted_trees", rounds=[2, 4, 6], depth=[1, 2, 3]),
    6: Grid("boosted_trees", rounds=[3, 6, 9, 12], depth=[2, 4, 6, 8]),
}
FOREST_GRID = RUN_GRIDS[1]
LOGISTIC_GRID = RUN_GRIDS[3]
BOOSTING_GRID = RUN_GRIDS[5]
BAYES_GRID = Grid("naive_bayes", smoothing=[0.1, 1.0, 10.0])
# Regularisation strength and elastic-net mixing parameter for the untuned logistic model.
FINAL_LOGISTIC_PARAMS = (0.001, 0.2)

_RUN_SCHEMA = """run_id int, algorithm string, n_balanced bigint, n_test bigint, param_1 double, param_2 double,
    accuracy double, auc double, seconds double"""
_GRID_SCHEMA = """run_id int, algorithm string, param_1 double, param_2 double, n_validation bigint,
    validation_auc double, chosen boolean"""
_SCORED_SCHEMA = (
    "pair_id bigint, class_label int, subset string, score double, prediction int"
)
_EFFECT_SCHEMA = """variant string, n_usable bigint, n_train bigint, tp bigint, fp bigint, tn bigint, fn bigint,
    auc double"""


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_rows: int | None = None,
    grids: Sequence[str] = (),
    features: Sequence[str] = (),
    label: str = "class",
    example_store: str | None = None,
) -> DataFrame:
    """Tune classifiers on labelled CSV files and return each run's held-out accuracy and AUC.

    The data is encoded, balanced and split once, so the test set is balanced too. Each run saves its classifier,
    candidates, test predictions and per-class metrics in ``run_<id>``. The saved ``comparison`` also includes each
    run's duration in seconds. All rows are used unless ``max_rows`` is given.

    ``grids``, each formatted like ``random_forest:trees=4,8:depth=1,2``, override the six default runs. Columns are
    read by position, unless ``features`` and ``label`` select them by header name, or ``example_store`` points to the
    output of ``features_by_header_name``.
    """
    runs = dict(enumerate(map(Grid.parse, grids), start=1)) or RUN_GRIDS
    with Store(spark, output_dir).new_version() as version:
        if example_store:
            examples = Store(spark, example_store).read("examples")
        elif features:
            examples = store_named_examples(
                read_table(spark, data_dir, "pair_files"), features, label, version
            )
        else:
            examples = store_examples(spark, data_dir, version)
        examples = examples.filter(is_trainable(feature_columns(examples), LABEL))
        if max_rows is not None:
            examples = sampling.limit_by_key(examples, RECORD_KEY, max_rows)
        return compare_runs(examples, RECORD_KEY, runs, version, seed)


def compare_algorithms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare all four algorithms, including naive Bayes, on the typed examples using small grids."""
    runs = dict(
        enumerate([FOREST_GRID, BAYES_GRID, LOGISTIC_GRID, BOOSTING_GRID], start=1)
    )
    with Store(spark, output_dir).new_version() as version:
        return compare_runs(
            read_usable_pairs(spark, data_dir), PAIR_KEY, runs, version, seed
        )


def compare_runs(
    examples: DataFrame,
    keys: list[str],
    runs: dict[int, Grid],
    version: Version,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune and test the given runs on a shared split, and write their outputs and ``comparison`` to ``version``.

    Runs execute sequentially and are saved afterwards, so ``seconds`` measures only each run's tuning and testing.
    """
    rows, completed_runs = [], []
    with _prepare_training_data(examples, keys, runs.values(), seed) as data:
        for run_id, grid in runs.items() if data else ():
            start_time, run_dir = time.perf_counter(), f"run_{run_id}"
            tuning_result, test_metrics = _tune_and_test(grid, data, version, run_dir)
            run_stats = (
                test_metrics.accuracy,
                test_metrics.auc,
                round(time.perf_counter() - start_time, 2),
            )
            rows.append(
                (
                    run_id,
                    grid.algorithm,
                    data.n_balanced,
                    data.n_test,
                    *_pad_params(tuning_result.point),
                    *run_stats,
                )
            )
            completed_runs.append((grid, tuning_result, test_metrics, version, run_dir))
    map_in_parallel(version.spark, lambda run: _save_run(*run), completed_runs)
    comparison = create_local_df(version.spark, rows, _RUN_SCHEMA)
    version.write(comparison=comparison.coalesce(1))
    return comparison.drop("seconds")


def tuning_grid_report(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    runs: dict[int, Grid] = RUN_GRIDS,
) -> DataFrame:
    """List the validation AUC of every candidate in ``runs``, and flag each run's best candidate."""
    with _prepare_training_data(
        read_usable_pairs(spark, data_dir), PAIR_KEY, runs.values(), seed
    ) as data:

        def build_run_report(run_id: int) -> list[tuple]:
            grid = runs[run_id]
            aucs = tuning.validate(grid, data)
            best_params = tuning.select_best_params(grid, aucs)
            return [
                (
                    run_id,
                    grid.algorithm,
                    *_pad_params(params),
                    data.n_validation,
                    auc,
                    params == best_params,
                )
                for params, auc in zip(grid.points, aucs)
            ]

        reports = (
            map_in_parallel(spark, build_run_report, reversed(runs)) if data else []
        )
    return create_local_df(
        spark, (row for rows in reversed(reports) for row in rows), _GRID_SCHEMA
    )


def smoothing_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """List the validation AUC of each candidate for naive Bayes, which is not among the six default runs."""
    return tuning_grid_report(spark, data_dir, seed, {1: BAYES_GRID}).selectExpr(
        "param_1 AS smoothing", "n_validation", "validation_auc", "chosen"
    )


def tuned_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: Sequence[int] = (),
    depth: Sequence[int] = (),
) -> DataFrame:
    """Tune a random forest over tree count and depth on balanced data, and score all usable rows."""
    grid = FOREST_GRID.trying(trees=trees, depth=depth)
    return tune_and_score(read_usable_pairs(spark, data_dir), grid, output_dir, seed)


def tuned_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    penalty: Sequence[float] = (),
    mix: Sequence[float] = (),
) -> DataFrame:
    """Tune elastic-net logistic regression on balanced data, and score all usable rows."""
    grid = LOGISTIC_GRID.trying(penalty=penalty, mix=mix)
    return tune_and_score(read_usable_pairs(spark, data_dir), grid, output_dir, seed)


def tuned_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rounds: Sequence[int] = (),
    depth: Sequence[int] = (),
) -> DataFrame:
    """Tune gradient-boosted trees over boosting rounds and depth on balanced data, and score all usable rows."""
    grid = BOOSTING_GRID.trying(rounds=rounds, depth=depth)
    return tune_and_score(read_usable_pairs(spark, data_dir), grid, output_dir, seed)


def tuned_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    smoothing: Sequence[float] = (),
) -> DataFrame:
    """Tune the smoothing parameter of multinomial naive Bayes on balanced data, and score all usable rows."""
    grid = BAYES_GRID.trying(smoothing=smoothing)
    return tune_and_score(read_usable_pairs(spark, data_dir), grid, output_dir, seed)


def tune_and_score(
    examples: DataFrame, grid: Grid, output_dir: str | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a grid search and return every example with its subset, its score and the best hyperparameters.

    Writes the classifier, each candidate's validation AUC, the test predictions and their ``class_metrics``
    under ``run``, and the test accuracy and AUC to ``metrics``.
    """
    spark = examples.sparkSession
    with _prepare_training_data(examples, PAIR_KEY, [grid], seed) as data:
        if data is None:
            scored, params = create_local_df(spark, [], _SCORED_SCHEMA), grid.points[0]
        else:
            with Store(spark, output_dir).new_version() as version:
                tuning_result, test_metrics = _tune_and_test(grid, data, version, "run")
                _save_run(grid, tuning_result, test_metrics, version, "run")
                version.write(
                    metrics=create_local_df(
                        spark, [test_metrics[-2:]], "accuracy double, auc double"
                    )
                )
            scored, params = (
                tuning_result.classifier.score(
                    repartition_if_small(data.rows, *PAIR_KEY)
                ),
                tuning_result.point,
            )
    return scored.withColumns(
        {name: F.lit(value) for name, value in zip(grid.names, params)}
    )


def tree_ensemble_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the best random forest and boosted model as one row per node, for inspection or external scoring.

    Each classifier is also saved under its algorithm's name, and the rows as ``nodes``.
    """
    grids = [FOREST_GRID, BOOSTING_GRID]
    with _prepare_training_data(
        read_usable_pairs(spark, data_dir), PAIR_KEY, grids, seed
    ) as data:
        if data is None or not data.train_has_both_classes:
            return create_local_df(spark, [], NODE_SCHEMA)
        with Store(spark, output_dir).new_version() as version:

            def tune_and_export(grid: Grid) -> DataFrame:
                classifier = tuning.tune(grid, data).classifier
                classifier.save(version.path(grid.algorithm))
                return tree_nodes(classifier, version.path(grid.algorithm))

            forest_nodes, boosted_nodes = map_in_parallel(spark, tune_and_export, grids)
            version.write(nodes=forest_nodes.unionByName(boosted_nodes))
    return version.read("nodes")


def naive_bayes_scores(
    spark: SparkSession, data_dir: str, smoothing: float = 1.0
) -> DataFrame:
    """Fit multinomial naive Bayes without class balancing, and predict each row's contact probability."""
    examples = read_usable_pairs(spark, data_dir)
    class_counts, encoder = run_in_parallel(
        spark,
        lambda: sampling.class_sizes(examples, LABEL),
        lambda: FeatureEncoder.fit(examples, FEATURES).shifted_to_zero(examples),
    )
    if not min(class_counts):
        return create_local_df(spark, [], _SCORED_SCHEMA).drop("subset")
    repartitioned = repartition_if_small(examples, *PAIR_KEY)
    model = BAYES_GRID.fit((smoothing,), _assemble_vectors(repartitioned, encoder))
    return Classifier(BAYES_GRID.algorithm, encoder, model).score(repartitioned)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every elastic-net candidate to convergence, to show which coefficients stay non-zero at each penalty."""
    examples = read_usable_pairs(spark, data_dir)
    models = fit_elastic_nets(
        examples, FeatureEncoder.fit(examples, FEATURES), LABEL, LOGISTIC_GRID.points
    )
    rows = [
        (
            *params,
            model.intercept,
            model.coefficients.toArray().tolist(),
            model.summary.objectiveHistory[-1],
        )
        for params, model in zip(LOGISTIC_GRID.points, models)
    ]
    schema = "penalty double, mix double, intercept double, weights array<double>, objective double"
    return create_local_df(spark, rows, schema)


def score_unlabelled_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model on all labelled rows, save it, and score the unlabelled rows with the reloaded model.

    ``unseen`` flags rows with a category absent from the training data. Writes the ``classifier`` and the ``scores``.
    """
    examples = read_usable_pairs(spark, data_dir)
    encoder = FeatureEncoder.fit(examples, FEATURES)
    unlabelled = encoder.flag_unseen(
        read_table(spark, data_dir, "residue_pairs").filter(F.isnull(LABEL))
    )
    scored = unlabelled.withColumn("score", F.lit(None).cast("double"))
    with Store(spark, output_dir).new_version() as version:
        for model in fit_elastic_nets(
            examples, encoder, LABEL, [FINAL_LOGISTIC_PARAMS]
        ):
            Classifier(LOGISTIC_GRID.algorithm, encoder, model).save(
                version.path("classifier")
            )
            scored = Classifier.load(spark, version.path("classifier")).score(
                unlabelled
            )
        version.write(scores=scored.select(*PAIR_KEY, "unseen", "score"))
    return version.read("scores")


def balancing_effect(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare logistic models trained with and without undersampling, tested on the original class distribution."""
    examples = read_usable_pairs(spark, data_dir)
    subset = sampling.assign_train_test_split(PAIR_KEY, seed=seed)
    train = examples.filter(subset == "train")
    test = examples.filter(subset == "test")
    encoder, class_counts, n_test = run_in_parallel(
        spark,
        lambda: FeatureEncoder.fit(examples, FEATURES),
        lambda: sampling.class_sizes(train, LABEL),
        test.count,
    )
    if not min(class_counts):
        return create_local_df(spark, [], _EFFECT_SCHEMA)

    def evaluate_variant(variant: str) -> tuple:
        variant_train, n_train = train, sum(class_counts)
        if variant == "balanced":
            variant_train = train.filter(
                sampling.within_class_limit(
                    train, LABEL, PAIR_KEY, seed=seed, sizes=class_counts
                )
            )
            n_train = 2 * min(class_counts)
        model = LOGISTIC_GRID.fit(
            FINAL_LOGISTIC_PARAMS, _assemble_vectors(variant_train, encoder)
        )
        scored = with_score(model, _assemble_vectors(test, encoder)).drop("features")
        result = tuning.evaluate(materialize(scored, "test-scores"), n_test)
        return (
            variant,
            sum(class_counts) + n_test,
            n_train,
            result.tp,
            result.fp,
            result.tn,
            result.fn,
            result.auc,
        )

    return create_local_df(
        spark,
        map_in_parallel(spark, evaluate_variant, ["natural", "balanced"]),
        _EFFECT_SCHEMA,
    )


def _prepare_training_data(
    examples: DataFrame, keys: list[str], grids: Iterable[Grid], seed: int
):
    non_negative = any(grid.needs_non_negative for grid in grids)
    return tuning.training_data(
        examples, feature_columns(examples), LABEL, keys, seed, non_negative
    )


def _assemble_vectors(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    return encoder.assemble(df).select("features", F.col(LABEL).alias("label"))


def _pad_params(params: tuple) -> tuple:
    return (*params, None)[:2]


def _tune_and_test(
    grid: Grid, data: tuning.TrainingData, version: Version, run_dir: str
) -> tuple[tuning.TuningResult, tuning.EvaluationMetrics]:
    """Run a grid search, write the best model's test predictions to ``run_dir``, and evaluate them."""
    tuning_result = tuning.tune(grid, data)
    scored = with_score(tuning_result.classifier.model, data.test).drop("features")
    version.write(
        **{f"{run_dir}/predictions": scored.withColumn("prediction", predicted_class())}
    )
    return tuning_result, tuning.evaluate(
        version.read(f"{run_dir}/predictions"), data.n_test
    )


def _save_run(
    grid: Grid,
    tuning_result: tuning.TuningResult,
    test_metrics: tuning.EvaluationMetrics,
    version: Version,
    run_dir: str,
) -> None:
    """Write a run's ``classifier``, its ``candidates``, and per-class precision, recall and F1 score."""
    spark = version.spark
    schema = ", ".join(f"{name} double" for name in [*grid.names, "validation_auc"])
    candidates = create_local_df(
        spark,
        [(*params, auc) for params, auc in zip(grid.points, tuning_result.aucs)],
        schema,
    )
    confusion_counts = create_local_df(
        spark, [test_metrics[:4]], "tp bigint, fp bigint, tn bigint, fn bigint"
    )
    reports = {
        "candidates": candidates,
        "class_metrics": class_metrics(confusion_counts, []),
    }
    run_in_parallel(
        spark,
        lambda: version.write(
            **{f"{run_dir}/{name}": df.coalesce(1) for name, df in reports.items()}
        ),
        lambda: tuning_result.classifier.save(version.path(f"{run_dir}/classifier")),
    )

"""Class-balanced training data preparation and hyperparameter grid search."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.randomness import DEFAULT_SEED, bernoulli_trial
from foreglass.operators.classifiers import (
    Classifier,
    ClassShare,
    Grid,
    predicted_class,
    with_score,
)
from foreglass.operators.features import FeatureEncoder
from foreglass.operators.metrics import (
    confusion_counts,
    count_by_score,
    rank_statistics,
)
from foreglass.operators.ordering import slice_by_range
from foreglass.operators.sampling import (
    CLASSES,
    TRAIN_SHARE,
    class_sizes,
    assign_train_test_split,
    within_class_limit,
)
from foreglass.runtime import cached, run_in_parallel

_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_ROWS_PER_TASK = 1_000_000


def assign_balanced_split(
    rows: DataFrame, label: str, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> tuple[Column, int]:
    """Undersample, then split. Return a ``train``/``test``/``spare`` column and the number of non-spare rows."""
    sizes = class_sizes(rows, label)
    is_sampled = within_class_limit(rows, label, keys, seed=seed, sizes=sizes)
    return F.when(is_sampled, assign_train_test_split(keys, seed=seed)).otherwise(
        "spare"
    ), 2 * min(sizes)


def get_training_partition_count(n_rows: int) -> int:
    """Return the partition count for an iterative fit. Small inputs get few partitions to limit task overhead."""
    return max(1, math.ceil(math.sqrt(n_rows) / 50), math.ceil(n_rows / _ROWS_PER_TASK))


def build_training_vectors(
    rows: DataFrame,
    encoder: FeatureEncoder,
    label: str,
    keys: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Assemble ``features`` and ``label`` columns with deterministic partitioning and row order.

    MLlib's tree models sample per partition, so a seed only reproduces a model if the data layout
    is also the same. ``n_rows`` determines the partition count and may be an estimate.
    """
    return (
        encoder.assemble(rows)
        .withColumnRenamed(label, "label")
        .withMetadata("label", _BINARY_LABEL)
        .drop(*encoder.features)
        .repartition(get_training_partition_count(n_rows), *keys)
        .sortWithinPartitions(*keys)
    )


@dataclass(frozen=True)
class TrainingData:
    """Datasets and feature encoder shared by all runs of an experiment.

    ``rows`` holds the raw rows with their ``subset``. The other DataFrames hold feature vectors;
    ``fitting`` and ``validation`` are disjoint and form the inner split of ``train``.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    train: DataFrame
    test: DataFrame
    fitting: DataFrame
    validation: DataFrame
    n_balanced: int
    n_test: int
    n_validation: int
    train_has_both_classes: bool
    fitting_has_both_classes: bool


@contextmanager
def training_data(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    non_negative: bool = False,
) -> Iterator[TrainingData | None]:
    """Encode, balance and split valid rows once, caching the vectors for the duration of a ``with`` block.

    Yields None if either class is missing. ``non_negative`` shifts numeric features to a minimum of
    zero, as required by naive Bayes.
    """

    def fit_encoder() -> FeatureEncoder:
        encoder = FeatureEncoder.fit(rows, features)
        return encoder.shifted_to_zero(rows) if non_negative else encoder

    encoder, (subset, n_balanced) = run_in_parallel(
        rows.sparkSession,
        fit_encoder,
        lambda: assign_balanced_split(rows, label, keys, seed),
    )
    if not n_balanced:
        yield None
        return
    rows = rows.withColumn("subset", subset)
    inner_split = F.when(
        bernoulli_trial(TRAIN_SHARE, keys, "validate", seed), "fitting"
    ).otherwise("validation")
    balanced = rows.filter("subset <> 'spare'").select(
        *keys,
        *features,
        label,
        F.when(F.col("subset") == "train", inner_split).otherwise("test").alias("part"),
    )
    vectors = build_training_vectors(balanced, encoder, label, keys, n_balanced)
    with cached(vectors), cached(vectors.filter("part = 'fitting'")) as fitting:
        counts = {
            (split, class_label): n
            for split, class_label, n in vectors.groupBy("part", "label")
            .count()
            .collect()
        }
        yield TrainingData(
            rows,
            encoder,
            train=vectors.filter("part <> 'test'"),
            test=vectors.filter("part = 'test'").drop("part"),
            fitting=fitting,
            validation=vectors.filter("part = 'validation'"),
            n_balanced=n_balanced,
            n_test=sum(counts.get(("test", class_label), 0) for class_label in CLASSES),
            n_validation=sum(
                counts.get(("validation", class_label), 0) for class_label in CLASSES
            ),
            train_has_both_classes=all(
                ("fitting", c) in counts or ("validation", c) in counts for c in CLASSES
            ),
            fitting_has_both_classes=all(
                ("fitting", class_label) in counts for class_label in CLASSES
            ),
        )


def exact_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact AUC of each run, regardless of its size."""
    return rank_statistics(
        slice_by_range(count_by_score(scored, by), [*by, "score"]), by
    ).select(*by, "auc")


class EvaluationMetrics(NamedTuple):
    """Test set metrics for one model. Undefined metrics are None."""

    tp: int
    fp: int
    tn: int
    fn: int
    accuracy: float | None
    auc: float | None


def evaluate(scored: DataFrame, n_rows: int) -> EvaluationMetrics:
    """Evaluate one model from the ``label`` and ``score`` of its ``n_rows`` test rows."""
    counts = confusion_counts(scored.withColumn("predicted", predicted_class()), by=[])
    (tp, fp, tn, fn), (auc,) = run_in_parallel(
        scored.sparkSession, counts.first, exact_auc(scored, []).first
    )
    return EvaluationMetrics(
        tp, fp, tn, fn, (tp + tn) / n_rows if n_rows else None, auc
    )


def score_candidates(models: Sequence[Model], vectors: DataFrame) -> DataFrame:
    """Score several models in one scan, returning ``label``, ``candidate`` (the model's index) and ``score``."""
    score_cols = [f"score_{i}" for i in range(len(models))]
    scored = vectors.select("features", "label")
    for model, score_col in zip(models, score_cols):
        scored = with_score(model, scored, score_col)
    return scored.select(
        "label", F.posexplode(F.array(*score_cols)).alias("candidate", "score")
    )


def validate(grid: Grid, data: TrainingData) -> list[float | None]:
    """Return the validation AUC of each grid point; AUCs are None if either inner split is missing a class."""
    if grid.needs_non_negative and len(data.encoder.offsets | data.encoder.sizes) < len(
        data.encoder.features
    ):
        raise ValueError(
            "Naive Bayes takes no negative features; prepare the data with non_negative=True."
        )
    if not data.fitting_has_both_classes:
        return [None] * len(grid.points)
    scored = score_candidates(grid.fit_all(data.fitting), data.validation)
    aucs = dict(exact_auc(scored, ["candidate"]).collect())
    return [aucs.get(i) for i in range(len(grid.points))]


def select_best_params(grid: Grid, aucs: Sequence[float | None]) -> tuple:
    """Return the grid point with the highest AUC. Ties go to the one listed first."""
    return max(zip(grid.points, aucs), key=lambda candidate: candidate[1] or 0.0)[0]


@dataclass(frozen=True)
class TuningResult:
    """Grid search result: validation AUCs, the best parameters, and the classifier refitted on all training rows."""

    aucs: list[float | None]
    point: tuple
    classifier: Classifier


def tune(grid: Grid, data: TrainingData) -> TuningResult:
    """Run a grid search on the inner split and refit with the best parameters."""
    aucs = validate(grid, data)
    best_params = select_best_params(grid, aucs)
    return TuningResult(aucs, best_params, refit(grid, best_params, data))


def refit(grid: Grid, params: tuple, data: TrainingData) -> Classifier:
    """Fit on all training rows with ``params``. Falls back to a constant-score model if a class is missing."""
    if not data.train_has_both_classes:
        return Classifier(ClassShare.NAME, data.encoder, ClassShare.fit(data.train))
    return Classifier(grid.algorithm, data.encoder, grid.fit(params, data.train))

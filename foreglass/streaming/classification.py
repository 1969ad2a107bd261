"""Streaming jobs for record scoring and confusion matrix aggregation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from foreglass.functions.randomness import DEFAULT_SEED
from foreglass.operators import metrics, sampling
from foreglass.operators.classifiers import Classifier, Grid
from foreglass.operators.features import FeatureEncoder
from foreglass.operators.tuning import build_training_vectors
from foreglass.plans.evaluation import RUN_KEY
from foreglass.plans.preparation import read_usable_pairs
from foreglass.plans.scoring import RECORD_SCORE_SCHEMA, score_records
from foreglass.runtime import run_in_parallel
from foreglass.sources.labelled import FEATURES, LABEL, PAIR_KEY
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import stream_table
from foreglass.streaming.ledger import record_unseen_rows
from foreglass.streaming.runner import process_available_batches

_log = logging.getLogger(__name__)

SCORING_FOREST = Grid("random_forest", trees=[64], depth=[8])

_CONFUSION_SCHEMA = "run_name string, tp bigint, fp bigint, tn bigint, fn bigint"


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each record in incoming CSV files exactly once with a saved random forest.

    The first run trains the model on the class-balanced, typed examples, and later runs reload it. Files
    stay unprocessed until the training data contains both classes. Records without six valid features
    are marked ``rejected``. Returns all scores written so far.
    """
    store = Store(spark, output_dir)
    model_version = store.part("model").latest() or _train_forest(
        read_usable_pairs(spark, data_dir), store.part("model"), seed
    )
    if model_version is None:
        _log.warning("Nothing is scored: the examples in %s lack a class.", data_dir)
        return store.read_appended("scores", RECORD_SCORE_SCHEMA)
    classifier = Classifier.load(spark, model_version.path("classifier"))
    files = stream_table(spark, data_dir, "pair_files", files_per_batch)
    process_available_batches(
        files,
        store,
        lambda batch, version: version.write(scores=score_records(classifier, batch)),
    )
    return store.read_appended("scores", RECORD_SCORE_SCHEMA)


def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each run's confusion matrix as its test predictions are logged."""
    store = Store(spark, output_dir)

    def update_counts(batch: DataFrame, version: Version) -> None:
        new_predictions = record_unseen_rows(
            metrics.valid_logged_predictions(batch),
            ["run_name", "example_id"],
            store,
            version,
        )
        counts = metrics.confusion_counts(new_predictions, RUN_KEY).unionByName(
            store.read_latest("confusion", _CONFUSION_SCHEMA)
        )
        version.write(confusion=counts.groupBy(*RUN_KEY).sum().toDF(*counts.columns))

    process_available_batches(
        stream_table(spark, data_dir, "holdout_scores", files_per_batch).drop("score"),
        store,
        update_counts,
    )
    return metrics.confusion_matrix(
        store.read_latest("confusion", _CONFUSION_SCHEMA), RUN_KEY
    )


def _train_forest(examples: DataFrame, store: Store, seed: int) -> Version | None:
    encoder, class_sizes = run_in_parallel(
        store.spark,
        lambda: FeatureEncoder.fit(examples, FEATURES),
        lambda: sampling.class_sizes(examples, LABEL),
    )
    if not min(class_sizes):
        return None
    balanced = examples.filter(
        sampling.within_class_limit(
            examples, LABEL, PAIR_KEY, seed=seed, sizes=class_sizes
        )
    )
    vectors = build_training_vectors(
        balanced, encoder, LABEL, PAIR_KEY, 2 * min(class_sizes)
    )
    model = SCORING_FOREST.fit(SCORING_FOREST.points[0], vectors)
    with store.new_version() as version:
        Classifier(SCORING_FOREST.algorithm, encoder, model).save(
            version.path("classifier")
        )
    return version

"""Jobs that train a single classifier with fixed hyperparameters, or score files with a saved classifier.

Each training job balances and splits the typed examples, saves its ``classifier``, and returns the
test set predictions. Results are empty unless the training data contains both classes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators.classifiers import Classifier, Grid
from foreglass.operators.features import has_all_features
from foreglass.operators.tuning import refit, training_data
from foreglass.plans.preparation import read_usable_pairs
from foreglass.runtime import create_local_df, repartition_if_small
from foreglass.sources.labelled import (
    FEATURES,
    LABEL,
    PAIR_KEY,
    RECORD_KEY,
    parse_typed_records,
)
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table

RECORD_SCORE_SCHEMA = (
    "file_id bigint, record_no bigint, status string, score double, prediction int"
)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 16,
    depth: int = 4,
) -> DataFrame:
    """Train and save a random forest, and score the test set."""
    return _train_and_score(
        spark, data_dir, output_dir, Grid("random_forest", trees=[trees], depth=[depth])
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 6,
    depth: int = 3,
) -> DataFrame:
    """Train and save gradient-boosted trees, and score the test set."""
    return _train_and_score(
        spark,
        data_dir,
        output_dir,
        Grid("boosted_trees", rounds=[trees], depth=[depth]),
    )


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.001,
    mix: float = 0.2,
) -> DataFrame:
    """Train and save an elastic-net logistic regression, and score the test set."""
    return _train_and_score(
        spark,
        data_dir,
        output_dir,
        Grid("logistic_regression", penalty=[penalty], mix=[mix]),
    )


def train_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = 1.0,
) -> DataFrame:
    """Train and save a multinomial naive Bayes model, and score the test set."""
    return _train_and_score(
        spark, data_dir, output_dir, Grid("naive_bayes", smoothing=[smoothing])
    )


def score_pair_files(
    spark: SparkSession, data_dir: str, classifier_store: str | None = None
) -> DataFrame:
    """Score every record of the labelled CSV files with a classifier saved by a training job.

    Without a ``classifier_store``, a logistic regression is trained first.
    """
    store = Store(spark, classifier_store)
    if classifier_store is None:
        train_logistic_regression(spark, data_dir, store.root)
        if store.latest() is None:
            return create_local_df(spark, [], RECORD_SCORE_SCHEMA)
    classifier = Classifier.load(spark, store.current().path("classifier"))
    return score_records(classifier, read_table(spark, data_dir, "pair_files"))


def score_records(classifier: Classifier, files_df: DataFrame) -> DataFrame:
    """Return one row per record, with status ``scored`` if all six features are valid and ``rejected`` otherwise."""
    status = (
        F.when(has_all_features(FEATURES), "scored")
        .otherwise("rejected")
        .alias("status")
    )
    return classifier.score(
        parse_typed_records(repartition_if_small(files_df, "file_id")).select(
            *RECORD_KEY, status, *FEATURES
        )
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, grid: Grid
) -> DataFrame:
    examples_df = read_usable_pairs(spark, data_dir)
    with training_data(
        examples_df, FEATURES, LABEL, PAIR_KEY, non_negative=grid.needs_non_negative
    ) as data:
        if data is None:
            return create_local_df(
                spark,
                [],
                "pair_id bigint, class_label int, score double, prediction int",
            )
        classifier = refit(grid, grid.points[0], data)
    with Store(spark, output_dir).new_version() as version:
        classifier.save(version.path("classifier"))
    return classifier.score(data.rows.filter("subset = 'test'").drop("subset"))

"""Registry of the four MLlib classifiers, with hyperparameter grids and model persistence."""

import itertools
import json
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators.features import FeatureEncoder, has_all_features
from foreglass.runtime import map_in_parallel
from foreglass.sources import filesystem


class _RandomForestModel(ml.RandomForestClassificationModel):
    # PySpark evaluates cached properties whenever it lists a model's parameters, and wrapping every
    # tree takes thousands of JVM calls. A plain property is only evaluated on access.
    trees = property(ml.RandomForestClassificationModel.trees.func)


class _GBTModel(ml.GBTClassificationModel):
    trees = property(ml.GBTClassificationModel.trees.func)


class _RandomForestEstimator(ml.RandomForestClassifier):
    def _create_model(self, java_model) -> _RandomForestModel:
        return _RandomForestModel(java_model)


class _GBTEstimator(ml.GBTClassifier):
    def _create_model(self, java_model) -> _GBTModel:
        return _GBTModel(java_model)


@dataclass(frozen=True)
class Algorithm:
    """An MLlib estimator, the MLlib names of its tuned hyperparameters, and its fixed parameters."""

    estimator: type
    model: type
    tuned: dict[str, str]
    fixed: dict[str, object]
    is_ensemble: bool = False


# Always set seeds explicitly: PySpark's default is a string hash, which varies between processes.
ALGORITHMS = {
    "random_forest": Algorithm(
        _RandomForestEstimator,
        ml.RandomForestClassificationModel,
        tuned={"trees": "numTrees", "depth": "maxDepth"},
        fixed={"seed": 1},
        is_ensemble=True,
    ),
    "boosted_trees": Algorithm(
        _GBTEstimator,
        ml.GBTClassificationModel,
        tuned={"rounds": "maxIter", "depth": "maxDepth"},
        fixed={"seed": 10},
        is_ensemble=True,
    ),
    "logistic_regression": Algorithm(
        ml.LogisticRegression,
        ml.LogisticRegressionModel,
        tuned={"penalty": "regParam", "mix": "elasticNetParam"},
        fixed={"family": "multinomial", "maxIter": 100},
    ),
    "naive_bayes": Algorithm(
        ml.NaiveBayes,
        ml.NaiveBayesModel,
        tuned={"smoothing": "smoothing"},
        fixed={"modelType": "multinomial"},
    ),
}

_DEFAULT_BINS = 32
# Each running fit holds its own copy of the training data, so limit concurrency across all callers.
_FIT_SEMAPHORE = threading.BoundedSemaphore(8)

NODE_SCHEMA = """algorithm string, tree_no int, tree_weight double, node_id int, kind string, n_rows bigint,
    feature string, feature_importance double, gain double, threshold double, left_categories array<string>,
    unseen_left boolean, left_child int, right_child int, value double"""


class Grid:
    """A hyperparameter grid for one algorithm, e.g. ``Grid("random_forest", trees=[4, 8], depth=[1, 2])``.

    ``fixed`` overrides the algorithm's untuned parameters, keyed by MLlib name.
    """

    def __init__(
        self,
        algorithm: str,
        fixed: dict[str, object] | None = None,
        **values: Sequence[float],
    ):
        if algorithm not in ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {algorithm!r}; choose from {', '.join(ALGORITHMS)}."
            )
        self.algorithm = algorithm
        self.names = list(ALGORITHMS[algorithm].tuned)
        if set(values) != set(self.names) or not all(values.values()):
            raise ValueError(
                f"{algorithm} needs values for {' and '.join(self.names)}, and for nothing else."
            )
        self.values = values
        self.points = list(itertools.product(*(values[name] for name in self.names)))
        self.fixed = ALGORITHMS[algorithm].fixed | (fixed or {})
        self.needs_non_negative = algorithm == "naive_bayes"

    def trying(self, **values: Sequence[float]) -> "Grid":
        """Return a copy with the given hyperparameter values. Omitted or empty ones keep their current values."""
        return Grid(
            self.algorithm,
            self.fixed,
            **{name: values.get(name) or old for name, old in self.values.items()},
        )

    @classmethod
    def parse(cls, spec: str) -> "Grid":
        """Parse a spec like ``random_forest:trees=4,8:depth=1,2``. Other parameters, such as ``seed=7``, are fixed."""
        algorithm, *settings = spec.split(":")
        values = {
            name: json.loads(f"[{raw}]")
            for name, _, raw in (s.partition("=") for s in settings)
        }
        tuned = ALGORITHMS[algorithm].tuned if algorithm in ALGORITHMS else {}
        fixed = {
            name: choices[0]
            for name, choices in values.items()
            if name not in tuned and len(choices) == 1
        }
        return cls(
            algorithm,
            fixed,
            **{name: choices for name, choices in values.items() if name not in fixed},
        )

    def fit(self, point: tuple, train_df: DataFrame) -> Model:
        """Fit a model for one grid point on the ``features`` and ``label`` columns."""
        return self._fit([point], train_df)[0]

    def fit_all(self, train_df: DataFrame) -> list[Model]:
        """Fit all grid points in parallel, starting with the last, which is usually the slowest."""
        return self._fit(self.points[::-1], train_df)[::-1]

    def _fit(self, points: list[tuple], train_df: DataFrame) -> list[Model]:
        algorithm = ALGORITHMS[self.algorithm]
        train_df, bin_params = (
            _ensure_category_bins(train_df) if algorithm.is_ensemble else (train_df, {})
        )

        def fit(point: tuple) -> Model:
            estimator = algorithm.estimator(
                **bin_params | self.fixed, **dict(zip(algorithm.tuned.values(), point))
            )
            with _FIT_SEMAPHORE:
                return _drop_training_summary(
                    estimator.fit(train_df), train_df.sparkSession
                )

        return map_in_parallel(train_df.sparkSession, fit, points)


def _drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Remove a model's training summary, as saving and reloading it would.

    Scoring sends the whole model to the executors. The summary references the session, which Spark cannot
    serialise once any of its jobs has used an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _ensure_category_bins(df: DataFrame) -> tuple[DataFrame, dict[str, object]]:
    """Return the training data and parameters that let MLlib trees split on every categorical feature.

    Trees need one bin per category, but MLlib caps the bin count at the row count. If there are too few rows,
    pad them with zero-weight copies, which do not affect the fit.
    """
    nominal_attrs = (
        df.schema["features"]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    n_categories = max(
        (attribute["num_vals"] for attribute in nominal_attrs), default=0
    )
    params = {"maxBins": max(_DEFAULT_BINS, n_categories)}
    if len(df.select("label").head(n_categories)) == n_categories:
        return df, params
    padding_df = df.limit(1).withColumn(
        "weight", F.explode(F.array_repeat(F.lit(0.0), n_categories))
    )
    return df.withColumn("weight", F.lit(1.0)).unionByName(padding_df), params | {
        "weightCol": "weight"
    }


@dataclass(frozen=True)
class ClassShare:
    """Constant fallback model for training data missing a class. Predicts the class 1 rate, or 0.5 if empty."""

    NAME = "class_share"

    share: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ClassShare":
        return cls(train_df.selectExpr("coalesce(avg(label), 0.5D)").first()[0])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability", array_to_vector(F.lit([1 - self.share, self.share]))
        )

    def save(self, path: str) -> None:
        filesystem.write_text(SparkSession.active(), path, repr(self.share))

    @classmethod
    def load(cls, path: str) -> "ClassShare":
        return cls(float(filesystem.read_text(SparkSession.active(), path)))


def with_score(
    model: Model | ClassShare, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of class 1 to a DataFrame with a ``features`` column.

    Raw predictions are unsuitable: for naive Bayes they are not normalised and rank rows incorrectly.
    """
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def predicted_class() -> Column:
    """Return 1 if ``score`` exceeds 0.5 and 0 otherwise, or null if the score is null."""
    return F.expr("int(score > 0.5)")


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature encoder."""

    algorithm: str
    encoder: FeatureEncoder
    model: Model | ClassShare

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the raw feature columns with ``score`` and ``prediction``, both null if any feature is null."""
        features = self.encoder.features
        vectors = self.encoder.assemble(
            df.withColumn("is_complete", has_all_features(features)).fillna(0, features)
        )
        return (
            with_score(self.model, vectors)
            .withColumn("score", F.expr("if(is_complete, score, NULL)"))
            .withColumn("prediction", predicted_class())
            .drop("is_complete", "features", *features)
        )

    def save(self, path: str) -> None:
        """Save the model and its encoder to a new directory."""
        spark = self.encoder.dictionary.sparkSession
        artifacts = {"model": self.model, "encoder": self.encoder}
        map_in_parallel(
            spark, lambda name: artifacts[name].save(f"{path}/{name}"), artifacts
        )
        filesystem.write_text(spark, f"{path}/algorithm.txt", self.algorithm)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        algorithm = filesystem.read_text(spark, f"{path}/algorithm.txt")
        model = (
            ClassShare if algorithm == ClassShare.NAME else ALGORITHMS[algorithm].model
        ).load(f"{path}/model")
        return cls(algorithm, FeatureEncoder.load(spark, f"{path}/encoder"), model)


def tree_nodes(classifier: Classifier, path: str) -> DataFrame:
    """Return one row per node of a saved tree ensemble, with everything needed to score without Spark.

    Each tree's root is node 0. A numeric split sends values <= ``threshold`` to ``left_child``. A categorical
    split sends ``left_categories`` left, along with unseen categories if ``unseen_left`` is true. A random
    forest's score is the mean ``value`` of the leaves reached; the score for gradient-boosted trees is
    ``1 / (1 + exp(-2 * sum(tree_weight * value)))``.
    """
    encoder = classifier.encoder
    spark = encoder.dictionary.sparkSession
    weights = spark.read.parquet(f"{path}/model/treesMetadata").toDF(
        "treeID", "settings", "tree_weight"
    )
    feature_lookups = {
        "feature": F.lit(encoder.features),
        "feature_importance": F.lit(
            classifier.model.featureImportances.toArray().tolist()
        ),
        "unseen_code": F.lit(
            [encoder.sizes.get(name) for name in encoder.features]
        ).cast("array<double>"),
    }
    nodes = (
        spark.read.parquet(f"{path}/model/data")
        .selectExpr(
            "treeID", "nodeData.*", "nodeData.split.leftCategoriesOrThreshold AS rule"
        )
        .withColumns(
            {
                name: F.get(lookup, "split.featureIndex")
                for name, lookup in feature_lookups.items()
            }
        )
        .join(weights, "treeID")
    )

    def build_left_condition(code: str) -> str:
        return f"if(split.numCategories > 0, array_contains(rule, {code}), {code} <= get(rule, 0))"

    left_categories = (
        nodes.join(encoder.dictionary, "feature")
        .filter(build_left_condition("double(code)"))
        .groupBy("treeID", "id")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
    )
    positive_rate = "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])"
    leaf_value = (
        positive_rate if classifier.algorithm == "random_forest" else "prediction"
    )
    return nodes.join(left_categories, ["treeID", "id"], "left").selectExpr(
        f"'{classifier.algorithm}' AS algorithm",
        "treeID + 1 AS tree_no",
        "tree_weight",
        "id AS node_id",
        "if(leftChild < 0, 'leaf', 'split') AS kind",
        "rawCount AS n_rows",
        "feature",
        "feature_importance",
        "if(leftChild < 0, NULL, gain) AS gain",
        "if(unseen_code IS NULL, get(rule, 0), NULL) AS threshold",
        "if(unseen_code IS NULL, NULL, coalesce(categories, array())) AS left_categories",
        f"{build_left_condition('unseen_code')} AS unseen_left",
        "nullif(leftChild, -1) AS left_child",
        "nullif(rightChild, -1) AS right_child",
        f"if(leftChild < 0, {leaf_value}, NULL) AS value",
    )

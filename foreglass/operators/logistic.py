"""Elastic-net logistic regression on the full dataset, fitted to convergence."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.operators.features import FeatureEncoder
from foreglass.runtime import map_in_parallel, materialize

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def fit_elastic_nets(
    train_df: DataFrame,
    encoder: FeatureEncoder,
    label_col: str,
    points: Sequence[tuple[float, float]],
) -> list[LogisticRegressionModel]:
    """Fit a two-class multinomial elastic net per (penalty, mix) grid point. Return ``[]`` if a class is missing.

    The objective is the mean negative log-likelihood plus ``penalty * sum(mix * |u| + (1 - mix) * u * u / 4)``,
    where ``u`` is a coefficient times its feature's sample standard deviation. It is solved in the
    binomial form, which has half as many parameters and a unique minimum.

    Duplicate rows are first aggregated into weighted rows. The features have low cardinality, so the
    table that the optimiser repeatedly scans stays bounded as the input grows.
    """
    weighted_df = train_df.groupBy(*encoder.features, label_col).agg(
        F.expr("double(count(*)) AS weight")
    )
    encoded_df = materialize(encoder.encode(weighted_df), "weighted-examples")
    has_both_classes, weight_sum, weight_sq_sum = encoded_df.selectExpr(
        f"min({label_col}) < max({label_col})", "sum(weight)", "sum(weight * weight)"
    ).first()
    if not has_both_classes:
        return []
    # MLlib assumes reliability weights, not frequency weights, which inflates its standard deviations by this factor.
    std_inflation = math.sqrt(
        (weight_sum - 1) / (weight_sum - weight_sq_sum / weight_sum)
    )
    vectors = encoded_df.select(
        array_to_vector(F.array(*encoder.features)).alias("features"),
        label_col,
        "weight",
    )

    def fit(point: tuple[float, float]) -> LogisticRegressionModel:
        penalty, mix = point
        l1_penalty = penalty * mix / std_inflation
        l2_penalty = penalty * (1 - mix) / 2 / std_inflation**2
        return LogisticRegression(
            family="binomial",
            labelCol=label_col,
            weightCol="weight",
            regParam=l1_penalty + l2_penalty,
            elasticNetParam=l1_penalty / (l1_penalty + l2_penalty) if penalty else 0.0,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectors)

    return map_in_parallel(train_df.sparkSession, fit, points)

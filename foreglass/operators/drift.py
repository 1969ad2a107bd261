"""Model drift detection and champion/challenger evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.operators.arima import auto_arima
from foreglass.operators.models import (
    MODEL_COLUMNS,
    as_stored_models,
    end_of_last_hour,
    apply_observations,
    get_new_histories,
)
from foreglass.operators.observations import SERIES
from foreglass.operators.series import collect_histories

ASSESSMENT_SCHEMA = """assessed_model_id bigint, decision string, expected_rmse double, rmse double,
    challenger_rmse double"""


def measure_drift(
    models: DataFrame, series: DataFrame, holdout_size: int, tolerance: float
) -> DataFrame:
    """Update models with new observations and flag those that have drifted.

    Models with fewer than ``holdout_size`` values after their ``last_hour`` are dropped. ``rmse`` is the
    one-step-ahead error on the latest ``holdout_size`` values. ``drifted`` is true unless ``rmse`` is at most
    ``tolerance`` times ``expected_rmse``, the training error.
    """
    new_histories = get_new_histories(models, series).filter(
        f"size(history) >= {holdout_size}"
    )
    eligible_models = models.drop("last_hour").join(
        _split_holdout(new_histories, holdout_size), SERIES
    )
    return apply_observations(
        apply_observations(eligible_models, "history"), "trial"
    ).selectExpr(
        *MODEL_COLUMNS,
        "if(sigma2 >= 0 AND sigma2 < double('Infinity'), sqrt(sigma2), NULL) AS expected_rmse",
        "rmse",
        f"(rmse <= {tolerance} * expected_rmse) IS NOT TRUE AS drifted",
    )


def run_champion_challenger(
    champions: DataFrame, series: DataFrame, holdout_size: int
) -> DataFrame:
    """Train a challenger for each drifted model and return the best model per series with its assessment.

    The challenger is trained on all but the latest ``holdout_size`` values and evaluated on that holdout to
    give ``challenger_rmse``. ``decision`` is ``healthy`` if there is no drift, ``replaced`` if the challenger
    has a lower RMSE, and ``kept`` otherwise.
    """
    drifted_series = series.join(champions.filter("drifted"), SERIES, "left_semi")
    fitted = auto_arima(
        _split_holdout(collect_histories(drifted_series), holdout_size)
    ).filter("status = 'fitted'")
    model_struct = f"struct({', '.join(MODEL_COLUMNS)})"
    challengers = as_stored_models(
        apply_observations(fitted, "trial"), end_of_last_hour()
    ).selectExpr(*SERIES, f"{model_struct} AS challenger", "rmse AS challenger_rmse")
    return (
        champions.join(challengers, SERIES, "left")
        .withColumn(
            "challenger",
            F.col("challenger").withField(
                "replaces", F.coalesce("replaces", "model_id")
            ),
        )
        .selectExpr(
            "*", f"if(challenger_rmse < rmse, challenger, {model_struct}) AS winner"
        )
        .selectExpr(
            "winner.*",
            "model_id AS assessed_model_id",
            "CASE WHEN challenger_rmse < rmse THEN 'replaced' WHEN drifted THEN 'kept' ELSE 'healthy' END AS decision",
            "expected_rmse",
            "rmse",
            "challenger_rmse",
        )
    )


def _split_holdout(histories: DataFrame, holdout_size: int) -> DataFrame:
    train_values = F.expr(
        f"slice(history, 1, greatest(size(history) - {holdout_size}, 0))"
    )
    return histories.withColumns(
        {
            "trial": F.slice("history", -holdout_size, holdout_size),
            "history": train_values,
        }
    )

"""Point-in-time answers to logged requests, using only the data available to each service at request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import day_start
from foreglass.functions.equation import forecast_path
from foreglass.operators.forecasts import HORIZONS, prediction_list, with_horizons
from foreglass.operators.joins import as_of_join, salted_join
from foreglass.operators.models import filter_valid_models
from foreglass.operators.observations import PAIRED_MEASURES, is_paired_measure
from foreglass.runtime import repartition_if_small
from foreglass.sources.provider import served_entries


def answer_from_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer each request once, from its city's latest same-day response that covers the requested horizon.

    ``responses`` is scanned twice, once for its join keys and once for its entries, so it should be
    materialized to avoid parsing twice.
    """
    join_keys = ["city", "day", "periods"]
    candidates = with_horizons(
        responses.withColumnRenamed("periods", "covered")
    ).filter("periods <= covered")
    candidates = candidates.withColumn("day", F.to_date("fetched_at"))
    matched = as_of_join(
        requests.withColumn("day", F.to_date("requested_at")),
        candidates,
        join_keys,
        "requested_at",
        "fetched_at",
        newest=F.struct("fetched_at", "response_id"),
    )
    status = (
        F.when(F.col("newest").isNotNull(), "ok")
        .when(F.col("periods").isin(*HORIZONS), "no_response")
        .otherwise("bad_periods")
    )
    answers = matched.select(
        "request_id", "periods", status.alias("status"), "newest.response_id"
    ).distinct()
    return salted_join(
        answers,
        responses.select("response_id", "days"),
        "response_id",
        "request_id",
        "left",
    ).select(*answers.columns, served_entries().alias("prediction"))


def match_models(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ids of the latest valid models as of each request, or a rejection ``reason``."""
    model_ids = {
        f"{name}_model": F.when(F.col("measure") == measure, F.col("model_id"))
        for name, measure in PAIRED_MEASURES.items()
    }
    candidates = filter_valid_models(models).filter(is_paired_measure())
    reason_expr = f"""CASE WHEN city IS NULL THEN 'no_city'
        WHEN periods IS NULL OR periods NOT IN {HORIZONS} THEN 'bad_periods'
        WHEN temp_model IS NULL OR hum_model IS NULL THEN 'no_model' END"""
    matched = as_of_join(
        requests, candidates, ["city"], "requested_at", "trained_at", **model_ids
    )
    return matched.withColumn("reason", F.expr(reason_expr))


def answer_from_models(accepted_requests: DataFrame, models: DataFrame) -> DataFrame:
    """Build one forecast document per matched request, with hours labelled from midnight of the request date.

    Each referenced model is evaluated once, regardless of how many requests it serves.
    """
    used_ids = accepted_requests.selectExpr(
        "explode(array(temp_model, hum_model)) AS model_id"
    ).distinct()
    used_models = repartition_if_small(filter_valid_models(models), "model_id").join(
        used_ids, "model_id", "left_semi"
    )
    forecasts = used_models.select(
        "model_id", forecast_path(max(HORIZONS)).alias("path")
    )
    answers = accepted_requests
    for name in PAIRED_MEASURES:
        measure_requests = accepted_requests.selectExpr(
            "request_id", "periods", f"{name}_model AS model_id"
        )
        joined = salted_join(measure_requests, forecasts, "model_id", "request_id")
        answers = answers.join(
            joined.selectExpr("request_id", f"slice(path, 1, periods) AS {name}"),
            "request_id",
        )
    answers = answers.withColumn("first_hour", day_start("requested_at"))
    return answers.select(
        "request_id", "periods", prediction_list("first_hour").alias("prediction")
    )

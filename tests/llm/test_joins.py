import uuid
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from foreglass.llm import joins
from foreglass.llm.joins import Lookup
from tests.support import rows


def run_and_count_jobs(spark, action: Callable[[], object]) -> tuple[object, int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_lookup_does_not_break_ml_scoring_in_same_session(spark):
    session = spark.newSession()
    assert Lookup(session.range(3), "numbers").n_rows == 3
    train_df = session.range(4).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("id div 2 AS label")
    )
    predictions_df = LogisticRegression(regParam=0.1).fit(train_df).transform(train_df)
    assert rows(predictions_df, "label", "prediction") == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
    ]


def test_small_upper_bound_skips_size_measurement(spark):
    assert run_and_count_jobs(
        spark, lambda: Lookup(spark.range(100), "numbers", at_most=500).is_small
    ) == (True, 1)


def test_small_table_is_counted_once_without_shuffle(spark):
    lookup = Lookup(spark.range(100), "numbers", at_most=500)
    assert run_and_count_jobs(spark, lambda: (lookup.n_rows, lookup.n_rows)) == (
        (100, 100),
        1,
    )


def test_join_strategy_uses_measured_size_when_upper_bound_is_loose(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert [
        Lookup(spark.range(n), "numbers", at_most=500).is_small for n in (10, 100)
    ] == [True, False]

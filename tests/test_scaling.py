"""Tests for query plan properties that matter only on large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foreglass import runtime
from foreglass.cli import JOBS
from foreglass.operators import tuning
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordering import slice_by_quantile
from foreglass.plans import history, steps, training
from foreglass.sources.model_store import read_models
from tests import brute_force
from tests.support import rows, settings


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(runtime, "_estimated_bytes", lambda df: 100 << 40)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("scan_series_csv", 0),
        ("unpivot_wide_csv", 0),
        ("flatten_provider_hours", 0),
        ("validate_provider_responses", 0),
        ("balance_classes", 0),
        ("cap_rows", 0),
        ("align_measures", 1),
        ("align_by_position", 1),
        ("infer_csv_schema", 1),
        ("clean_series", 2),
        ("fit_ar_models", 2),
        ("series_autocorrelation", 2),
        ("auto_arima_backtest", 2),
        ("rolling_origin_backtest", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_bottleneck_operators(
    spark, tiny_dir, as_if_large, name, n_shuffles
):
    plan = get_executed_plan(JOBS[name](spark, tiny_dir))
    assert plan.count("Exchange ") == n_shuffles
    assert not re.search(
        "SinglePartition|BatchEvalPython|CartesianProduct|NestedLoop", plan
    )


def test_readings_are_partially_aggregated_before_first_shuffle(
    spark, tiny_dir, as_if_large
):
    assert (
        "partial_max_by"
        in get_executed_plan(history.clean_series(spark, tiny_dir)).split("Exchange ")[
            -1
        ]
    )


def test_readings_are_aggregated_before_join_with_models(spark, tiny_dir, as_if_large):
    unmatched_df = training.get_histories_without_model(
        history.observed_series(spark, tiny_dir), read_models(spark, tiny_dir)
    )
    assert re.search(
        "Join.*partial_max_by.*readings", get_executed_plan(unmatched_df), re.DOTALL
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(steps.city_observations(spark, tiny_dir, ["A"]))
    assert "EqualTo(city,A)" in plan and "delivered_at" not in plan


@pytest.mark.parametrize(
    ("name", "work"),
    [
        ("flatten_provider_hours", "from_json(StructField(found,ArrayType(StructType"),
        ("flatten_provider_hours", "from_json(StructField(found,ArrayType(StringType"),
        ("flatten_provider_hours", "from_json(StructField(_time"),
        ("auto_arima_search_trace", "ArrowEvalPython"),
    ],
)
def test_expensive_operation_appears_once_in_plan(spark, tiny_dir, name, work):
    assert get_executed_plan(JOBS[name](spark, tiny_dir)).count(work) == 1


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k", "hash(id) AS v"
    )
    lookup_df = spark.range(2000).groupBy(F.expr("id % 1000 AS k")).count()
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, small_thresholds):
        total_df = lookup_join(facts_df, lookup_df, ["k"]).agg(
            F.sum("count"), F.max("v")
        )
        assert total_df.collect()[0][0] == 600_000
    assert "skew=true" in get_executed_plan(total_df)


def test_quantile_slices_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(50_000).selectExpr("0.5 + pow(id / 50000, 3) * 1e-3 AS x")
    assert (
        slice_by_quantile(skewed_df, "x", skewed_df)
        .groupBy("slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3000
    )


def test_auc_is_exact_when_run_spans_multiple_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 AS run", "int(hash(id) > 0) AS label", "hash(id, 1) % 300 AS score"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        aucs = [auc for _, auc in rows(tuning.exact_auc(df, ["run"]))]
    runs = [rows(df.filter(F.col("run") == run), "label", "score") for run in (0, 1)]
    assert aucs == pytest.approx(
        [brute_force.auc(*zip(*run)) for run in runs], abs=1e-12
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    unconfigured = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(unconfigured, "x")

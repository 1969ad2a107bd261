"""Tests for task sizing and edge-case readings in the streaming refit."""

import math
import re

import pytest

from foreglass import runtime
from foreglass.sources.keyed_table import KeyedTable
from foreglass.streaming import models
from tests.support import assert_same_rows, hour, make_readings, rows, settings


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the most recent write to each table."""
    plans_by_table = {}
    original_write = KeyedTable._write

    def capture_plan_and_write(self, df, version, table):
        plans_by_table[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(self, df, version, table)

    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    return plans_by_table


def test_task_count_scales_with_input_size_without_map_side_aggregation(
    spark, inputs, out, plans, monkeypatch
):
    def refit_and_count_tasks(n_bytes: int) -> dict[str, int]:
        monkeypatch.setattr(runtime, "_estimated_bytes", lambda df: n_bytes)
        inputs.add("readings", make_readings({("A", "temperature"): [1.0, 2.0]}))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            models.stream_ar_refit(spark, inputs.dir, out)
        return {
            table: max(map(int, re.findall(r"Exchange .*, (\d+)\), ", plan)))
            for table, plan in plans.items()
        }

    monkeypatch.setattr(
        runtime,
        "task_count",
        lambda spark, amount, per_task: math.ceil(amount / per_task),
    )
    small_counts = refit_and_count_tasks(40 << 20)
    large_counts = refit_and_count_tasks(80 << 20)
    assert {table: large_counts[table] for table in small_counts} == {
        table: 2 * n for table, n in small_counts.items()
    }
    assert large_counts["hours"] == large_counts["hours_changes"]
    for table in ("hours_changes", "hours"):
        assert (
            plans[table].count("Exchange ") == 1
            and "Aggregate" not in plans[table].split("Exchange ")[-1]
        )
    assert "LeftSemi" not in plans["days_changes"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_invalid_and_late_readings_refit_only_affected_series(
    spark, inputs, out, broadcast_limit
):
    linear_values = [float(i) for i in range(40)]
    first_batch = make_readings(
        {
            ("A", "m"): linear_values,
            ("B", "m"): [7.0],
            ("C", "m"): [3.0],
            (None, "m"): [1.0],
        }
    )
    late_row = first_batch.pop(5)
    # Synthetic edge cases: a non-finite reading that retracts a value, a null timestamp, and a null ID.
    invalid_rows = [
        (90, "B", "m", hour(0.5), math.inf),
        (91, "D", "m", None, 1.0),
        (None, "E", "m", hour(0), 1.0),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch in (
            first_batch * 2,
            [],
            [late_row, late_row, *((*row, hour(99)) for row in invalid_rows)],
        ):
            fits_df = models.stream_ar_refit(
                spark, inputs.add("readings", batch).dir, out
            )
    assert_same_rows(
        rows(fits_df),
        [
            ("A", "m", 40, hour(39), 1.0, 1.0, 40.0),
            ("C", "m", 1, hour(0), 0.0, 1.0, 3.0),
        ],
    )
    for table in ("days_changes", "baselines_changes"):
        assert rows(spark.read.parquet(f"{out}/v000003/{table}"), "city") == [
            ("A",),
            ("B",),
            ("E",),
        ]

"""Tests for series profile shuffles, skew handling and edge-case readings."""

import math
import re

import pytest

from foreglass import runtime
from foreglass.operators import series
from foreglass.plans import history
from foreglass.plans.history_sql import SERIES_PROFILE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    hour,
    make_readings,
    rows,
)

UNIFORM_READINGS = make_readings({(f"C{i}", "m"): [1.0, 2.0, 4.0] for i in range(200)})


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(runtime, "_estimated_bytes", lambda df: 1 << 40)
    monkeypatch.setattr(runtime, "task_count", lambda *_: 4)


def get_shuffles(df) -> list[str]:
    """Return the physical plan's Exchange nodes in reverse execution order."""
    return re.findall(
        r"Exchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


def test_shuffles_readings_once_then_only_aggregates(spark, inputs):
    profile_df = history.series_profile(
        spark, inputs.add("readings", UNIFORM_READINGS).dir
    )
    shuffles = get_shuffles(profile_df)
    assert len(shuffles) == 2 and "hour_start" not in shuffles[0]
    assert_matches_sql(profile_df, SERIES_PROFILE, inputs.dir)


@pytest.mark.parametrize("observed_at", [hour(1), None])
def test_skewed_readings_are_partitioned_by_reading_id(spark, inputs, observed_at):
    skewed_rows = [
        (1000 + i, "C0", "m", observed_at, float(i), hour(25)) for i in range(300)
    ]
    profile_df = history.series_profile(
        spark, inputs.add("readings", UNIFORM_READINGS + skewed_rows * 2).dir
    )
    assert any("reading_id" in shuffle for shuffle in get_shuffles(profile_df))
    assert_matches_sql(profile_df, SERIES_PROFILE, inputs.dir)


@pytest.mark.parametrize("crowded_above", [0, 100])
def test_edge_case_profiles_match_with_and_without_skew_handling(
    spark, inputs, monkeypatch, crowded_above
):
    monkeypatch.setattr(series, "_CROWDED", crowded_above)
    assert rows(history.series_profile(spark, inputs.add("readings", []).dir)) == []
    # Synthetic edge cases: null names, timestamps and IDs, non-finite values, and a duplicate ID.
    cases = [
        (1, "A", "m", hour(0), 9.0),
        (2, "A", "m", hour(0.5), -0.0),
        (3, "A", "m", hour(1.5), 5.0),
        (4, "A", "m", hour(1), math.nan),
        (5, "A", "m", None, 7.0),
        (6, "B", "m", None, None),
        (7, None, None, hour(0), 3.0),
        (7, None, None, hour(30), 3.0),
        (None, None, None, hour(0), 8.0),
        (None, "C", "m", hour(0), 1.0),
        (None, "C", "m", hour(0), 2.0),
    ]
    profiles = rows(
        history.series_profile(
            spark, inputs.add("readings", [(*row, hour(49)) for row in cases] * 2).dir
        )
    )
    expected = [
        (None, None, 3, 2, 0, hour(0), hour(30), 3.0, 3.0, 3.0, 0.0, "short"),
        ("A", "m", 5, 1, 1, hour(0), hour(0), 0.0, 0.0, 0.0, None, "short"),
        ("B", "m", 1, 0, 0, *[None] * 6, "empty"),
        ("C", "m", 2, 0, 1, *[None] * 6, "empty"),
    ]
    assert_same_rows(profiles, expected)
    assert "-0.0" not in repr(profiles)

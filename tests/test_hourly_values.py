"""Tests for deduplicating readings to one value per series and hour."""

import re

from foreglass.operators.observations import get_latest_hourly_readings
from foreglass.sources.tables import read_table
from tests.support import hour, make_readings, rows


def test_aggregation_groups_by_day_instead_of_hour(spark, inputs, capsys):
    inputs.add("readings", make_readings({("A", "temperature"): [1.0]}))
    get_latest_hourly_readings(read_table(spark, inputs.dir, "readings")).explain()
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\]", re.sub(r"#\d+", "", capsys.readouterr().out)
    )
    assert grouping_keys == ["city, measure, day"] * 2


def test_keeps_hours_with_missing_values_and_omits_unreported_hours(spark, inputs):
    values = [
        (-0.5, 1.0),
        (0, 2.0),
        (2.5, 3.0),
        (2, 4.0),
        (23, 5.0),
        (23.9, float("nan")),
        (24, None),
    ]
    readings = [
        (i, "A", "temperature", hour(n), value, hour(48))
        for i, (n, value) in enumerate(values)
    ]
    inputs.add(
        "readings", [*readings, *readings, (9, "A", "temperature", None, 6.0, hour(48))]
    )
    hourly_df = get_latest_hourly_readings(read_table(spark, inputs.dir, "readings"))
    expected = {-1: 1.0, 0: 2.0, 2: 4.0, 23: None, 24: None}
    assert rows(hourly_df, "hour_start", "val") == [
        (hour(n), value) for n, value in expected.items()
    ]

"""Tests for partitioning in change detection between delivered sheets."""

from foreglass.operators import deliveries
from foreglass.plans import weather
from tests.support import hour, rows, make_sheet


def test_partition_count_scales_with_sheet_size(spark, inputs, monkeypatch):
    bodies = [
        make_sheet("t,A,B", (0, 1, 2)),
        make_sheet("t,A", (0, 3), (1, 4)),
        make_sheet("t,A", (0, 3), (1, 5)),
    ]
    inputs.add(
        "weather_files",
        [(i, 1, "temperature", hour(i), body) for i, body in enumerate(bodies)],
    )
    monkeypatch.setattr(deliveries, "_SHEET_BYTES_PER_TASK", 2)
    changes_df = weather.delivery_changes(spark, inputs.dir)
    assert changes_df.rdd.getNumPartitions() >= sum(map(len, bodies))
    assert rows(changes_df, "file_id", "city", "change", "old_val", "new_val") == [
        (1, "A", "added", None, 4),
        (1, "A", "changed", 1, 3),
        (1, "B", "withdrawn", 2, None),
        (2, "A", "changed", 4, 5),
    ]

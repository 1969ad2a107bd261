"""Tests for partitioning when loading zipped sheets."""

from foreglass.plans import weather
from tests.support import hour, rows, make_sheet, make_zip


def test_partition_count_scales_with_archive_size(spark, inputs, monkeypatch):
    archives = [
        make_zip({"a.csv": make_sheet(f"t,{city}", (0, i))})
        for i, city in enumerate("ABC")
    ]
    inputs.add(
        "weather_archives",
        [(i, i, "temperature", hour(0), archive) for i, archive in enumerate(archives)],
    )
    original_cached = weather.cached
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_cached(df)

    monkeypatch.setattr(weather, "cached", record_partition_count)
    monkeypatch.setattr(weather, "_ZIPPED_BYTES_PER_TASK", 10)
    assert rows(weather.daily_weather_load(spark, inputs.dir), "city", "temp") == [
        ("A", 0),
        ("B", 1),
        ("C", 2),
    ]
    assert min(partition_counts) >= sum(map(len, archives)) / 10

"""Tests for backfill I/O, intermediate storage and output file layout."""

import math
from pathlib import Path

from pyspark.sql import functions as F

from foreglass.plans import backfill
from foreglass.plans.backfill_sql import BACKFILL_DAILY_HISTORY
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table
from tests.support import assert_matches_sql, hour, make_readings, rows


def test_backfill_cleans_up_staged_loads_and_limits_files_per_day(
    spark, inputs, out, monkeypatch
):
    inputs.add(
        "readings", make_readings({(city, "temperature"): [1.0] * 96 for city in "AB"})
    )
    inputs.add("later_readings", make_readings({("A", "temperature"): [3.0] * 96}))
    monkeypatch.setattr(backfill, "task_count", lambda *_: 12)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    log_df = backfill.backfill_daily_history(spark, inputs.dir, out)
    assert rows(log_df, "n_inserted", "n_stored", "temp_mean") == [(48, 48, 2.0)] * 4
    assert not list(checkpoint_dir.glob("loads-*"))
    assert 12 <= len(list(Path(out).glob("v*/history/*/*.parquet"))) < 12 + 4


def test_backfill_scans_input_only_to_plan_load_and_quarantine(
    spark, inputs, out, monkeypatch
):
    for table in ("readings", "later_readings"):
        inputs.add(table, make_readings({("A", "temperature"): [1.0] * 50}))
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        backfill,
        "read_table",
        lambda *args: read_table(*args).filter(count_rows_udf("reading_id")),
    )
    backfill.backfill_daily_history(spark, inputs.dir, out)
    assert rows_read.value == 3 * 100


def test_skewed_series_is_split_across_tasks_within_a_day(
    spark, inputs, out, monkeypatch
):
    inputs.add(
        "readings",
        [(i, "A", "temperature", hour(i / 60), 1.0, hour(25)) for i in range(24 * 60)],
    )
    monkeypatch.setattr(backfill, "task_count", lambda *_: 3)
    backfill.backfill_daily_history(spark, inputs.add("later_readings", []).dir, out)
    assert len(list(Path(out).glob("v*/history/*/*.parquet"))) == 3


def test_unskewed_series_is_not_fragmented_across_files_within_a_day(
    spark, inputs, out, monkeypatch
):
    inputs.add(
        "readings",
        make_readings({(f"C{i}", "temperature"): [1.0] * 24 for i in range(100)}),
    )
    monkeypatch.setattr(backfill, "task_count", lambda *_: 4)
    backfill.backfill_daily_history(spark, inputs.add("later_readings", []).dir, out)
    history_df = spark.read.parquet(Store(spark, out).latest().path("history"))
    assert history_df.select("city", "_metadata.file_name").distinct().count() < 115


def test_empty_null_timestamp_and_edge_case_loads_are_applied_exactly_once(
    spark, inputs, out
):
    # Synthetic loads: a null timestamp, then a null city, an infinite value and a pre-epoch date.
    null_timestamp_rows = [(1, "A", "temperature", None, 1.0, hour(25))]
    edge_case_rows = [
        (2, None, "temperature", hour(1), 2.0, hour(49)),
        (3, "A", "temperature", hour(1), math.inf, hour(49)),
        (4, "A", "temperature", hour(-600_000.5), 4.0, hour(49)),
    ]
    corrections = [
        (5, None, "temperature", hour(1.5), 5.0, hour(73)),
        (0, "A", "temperature", hour(1), 6.0, hour(73)),
    ]
    inputs.add("later_readings", [])
    for load in ([], null_timestamp_rows, edge_case_rows, corrections):
        log_df = backfill.backfill_daily_history(
            spark, inputs.add("readings", load * 2).dir, out
        )
        assert_matches_sql(log_df, BACKFILL_DAILY_HISTORY, inputs.dir)
    store = Store(spark, out)
    assert len(store.versions()) == 3
    assert rows(backfill.DAILY_HISTORY.read(store), "reading_id", "val") == [
        (3, None),
        (4, 4.0),
        (5, 5.0),
    ]
    assert rows(store.read_appended("quarantine", "reading_id bigint")) == [(1,), (1,)]

import json
import zipfile
from pathlib import Path

import pytest

from foreglass.plans import backfill, imports, weather
from foreglass.sources.archives import validate_archives
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import add_edge_case_tables
from tests.support import (
    assert_same_rows,
    hour,
    query_sql,
    make_readings,
    rows,
    make_sheet,
    stopped_before_publishing,
    make_zip,
)


@pytest.fixture(params=["sample", "odd"])
def archive_dir(request, spark, sample_dir, inputs):
    return sample_dir if request.param == "sample" else add_edge_case_tables(inputs)


def read_csv_lines(directory: str) -> list[str]:
    return [
        line
        for path in sorted(Path(directory).glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_daily_load_matches_python_reference(spark, archive_dir):
    archives = query_sql("FROM weather_archives", archive_dir).to_pylist()
    assert_same_rows(
        rows(weather.daily_weather_load(spark, archive_dir)),
        brute_force.build_expected_history(archives),
    )


def test_manifest_matches_python_reference(spark, archive_dir):
    expected = []
    for archive in query_sql("FROM weather_archives", archive_dir).to_pylist():
        members = brute_force.read_archive_members(archive["zip_bytes"])
        if members is None:
            expected.append((archive["archive_id"], "unreadable", *[None] * 9))
            continue
        sizes = [len(content) for name, content in members if name.endswith(".csv")]
        sheets = brute_force.parse_sheets(members)
        records = [(header, record) for header, *body in sheets for record in body]
        times = [
            timestamp
            for pair in records
            if (timestamp := brute_force.parse_record_time(*pair))
        ]
        n_ragged = sum(len(header) != len(record) for header, record in records)
        cities = {city for header, *_ in sheets for city in header[1:]}
        counts = (
            len(members),
            len(sizes),
            sum(sizes),
            len(times),
            n_ragged,
            len(records) - len(times) - n_ragged,
        )
        time_range = min(times, default=None), max(times, default=None)
        expected.append(
            (
                archive["archive_id"],
                "ok" if times else "no_data",
                *counts,
                len(cities),
                *time_range,
            )
        )
    assert_same_rows(rows(weather.archive_manifest(spark, archive_dir)), expected)


def test_load_quarantines_corrupt_archives_and_falls_back_to_last_valid(
    spark, inputs, out
):
    valid = make_zip(
        {
            "a.csv": make_sheet("time,A", (1, 1), (2, 2)) + "never,3\n",
            "b.csv": make_sheet("time,A", (2, "?")),
        }
    )
    # Simulate corruption by changing one byte in a non-CSV member.
    corrupt = make_zip(
        {"a.csv": make_sheet("time,A", (1, 9)), "n.txt": "fine"}, zipfile.ZIP_STORED
    ).replace(b"fine", b"fire")
    archives = [valid, corrupt, valid[:-9], None]
    inputs.add(
        "weather_archives",
        [(i, 1, "temperature", hour(0), data) for i, data in enumerate(archives)],
    )

    loaded_df = weather.daily_weather_load(spark, inputs.dir, out)
    version = Store(spark, out).latest()
    assert rows(loaded_df) == [("A", hour(1), 1.0, None), ("A", hour(2), None, None)]
    assert rows(version.read("quarantined_archives"), "archive_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows(version.read("quarantined_records"), "text", "reason") == [
        ("never,3", "bad_time")
    ]
    assert set(read_csv_lines(version.path("csv"))) == {
        "city,DATE,TEMP,HUM",
        f"A,{hour(1)},1.0,",
        f"A,{hour(2)},,",
    }


def test_manifest_handles_corruption_at_any_byte(spark, inputs):
    # Simulate corruption by overwriting each byte in turn, for every compression method.
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    intact = [
        make_zip({"é.csv": make_sheet("time,A", (1, 1))}, method) for method in methods
    ]
    corrupt = [
        z[:i] + byte + z[i + 1 :]
        for z in intact
        for i in range(len(z))
        for byte in (b"\x00", b"\xff")
    ]
    inputs.add(
        "weather_archives",
        [(i, 1, "humidity", hour(0), data) for i, data in enumerate(corrupt)],
    )
    statuses = rows(weather.archive_manifest(spark, inputs.dir), "archive_id", "status")
    assert [status == "unreadable" for _, status in statuses] == [
        brute_force.read_archive_members(d) is None for d in corrupt
    ]


def test_interrupted_load_keeps_previous_version_until_rerun(spark, inputs, out):
    inputs.add(
        "weather_archives",
        [
            (
                1,
                1,
                "humidity",
                hour(0),
                make_zip({"a.csv": make_sheet("time,A", (1, 1))}),
            )
        ],
    )
    initial_rows = rows(weather.daily_weather_load(spark, inputs.dir, out))
    inputs.add(
        "weather_archives",
        [
            (
                2,
                1,
                "humidity",
                hour(0),
                make_zip({"a.csv": make_sheet("time,B", (2, 2))}),
            )
        ],
    )
    with stopped_before_publishing():
        weather.daily_weather_load(spark, inputs.dir, out)
    assert rows(Store(spark, out).read("collection")) == initial_rows
    weather.daily_weather_load(spark, inputs.dir, out)
    assert rows(Store(spark, out).read("collection")) == [("B", hour(2), None, 2.0)]


def test_city_export_is_sorted_by_time_and_replaces_previous_export(spark, inputs, out):
    inputs.add(
        "weather_files",
        [
            (
                1,
                1,
                "temperature",
                hour(0),
                make_sheet("time,A,B", (2, 1.5, 0), (1, "", 0)),
            )
        ],
    )
    weather.export_city_csv(spark, inputs.dir, out, city="B")
    weather.export_city_csv(spark, inputs.dir, out, city="A")
    assert read_csv_lines(Store(spark, out).latest().path("csv")) == [
        "DATE,TEMP,HUM",
        f"{hour(1)},,",
        f"{hour(2)},1.5,",
    ]
    assert rows(weather.export_city_csv(spark, inputs.dir, out, city="Nowhere")) == []


def test_unpivot_quarantines_malformed_records_with_reason(spark, inputs, out):
    inputs.add(
        "weather_files",
        [
            (
                1,
                1,
                "humidity",
                hour(0),
                make_sheet("time,A", (1, 1, 2), (2, 3)) + "time,A",
            )
        ],
    )
    assert rows(
        weather.unpivot_wide_csv(spark, inputs.dir, out), "record_no", "val"
    ) == [(2, 3.0)]
    assert rows(Store(spark, out).read("quarantine"), "record_no", "reason") == [
        (1, "ragged"),
        (3, "bad_time"),
    ]


def test_upsert_is_restartable_and_idempotent(spark, inputs, out):
    inputs.add("readings", make_readings({("A", "humidity"): [1.0, 2.0, 3.0]}))
    inputs.add(
        "weather_files",
        [(1, 1, "humidity", hour(0), make_sheet("time,A", (1, 2), (2.5, "?"), (3, 4)))],
    )
    with stopped_before_publishing("sheets"):
        weather.upsert_observations(spark, inputs.dir, out)

    def run_upsert():
        return [
            row[2:] for row in rows(weather.upsert_observations(spark, inputs.dir, out))
        ]

    values = [(hour(0), 1.0), (hour(1), 2.0), (hour(2), None), (hour(3), 4.0)]
    assert run_upsert() == [
        (*v, action)
        for v, action in zip(values, ["kept", "unchanged", "updated", "inserted"])
    ]
    assert run_upsert() == [
        (*v, action) for v, action in zip(values, ["kept", *["unchanged"] * 3])
    ]


def test_incremental_backfill_matches_single_run_and_writes_only_affected_partitions(
    spark, inputs, out
):
    data_dir = add_edge_case_tables(inputs)
    store = Store(spark, out)
    single_run_rows = rows(
        backfill.backfill_daily_history(spark, data_dir, f"{out}-once")
    )
    backfill.backfill_daily_history(spark, data_dir, out, last_day="2024-03-11")
    with stopped_before_publishing():
        backfill.backfill_daily_history(spark, data_dir, out)
    backfill.backfill_daily_history(spark, data_dir, out, last_day="2024-03-17")
    for _ in range(2):
        assert_same_rows(
            rows(backfill.backfill_daily_history(spark, data_dir, out)), single_run_rows
        )
    assert len(store.versions()) == 3
    assert [path.name for path in Path(store.latest().path("history")).glob("*=*")] == [
        "stored_day=2024-03-10"
    ]
    assert rows(backfill.DAILY_HISTORY.read(store)) == rows(
        backfill.DAILY_HISTORY.read(Store(spark, f"{out}-once"))
    )
    assert rows(store.read_appended("quarantine", "reading_id bigint")) == [
        (6,),
        (9000,),
    ]


def test_append_keeps_existing_documents_and_loads_each_file_once(spark, inputs, out):
    inputs.add("import_files", [(1, "x", "a\n1\n1,2\n")])
    imports.load_collections(spark, inputs.dir, out)
    inputs.add("import_files", [(2, "x", "a\n1\n")])
    with stopped_before_publishing():
        imports.load_collections(spark, inputs.dir, out)
    for _ in range(2):
        assert rows(
            imports.load_collections(spark, inputs.dir, out), "file_id", "text_value"
        ) == [(1, "1"), (2, "1")]
    assert rows(
        Store(spark, out).read_appended("quarantined_records", "text string")
    ) == [("1,2",)]


def test_reload_replaces_only_collections_with_a_valid_file(
    spark, inputs, other_inputs, out
):
    inputs.add(
        "import_files", [(1, "x", "a\n1\n"), (2, "y", "a\n2\n"), (3, "z", "a\n3\n")]
    )
    imports.load_collections(spark, inputs.dir, out)
    other_inputs.add(
        "import_files", [(4, "x", "b\n4\n"), (5, "x", "c\n5\n"), (6, "y", "b\n")]
    )

    def read_stored_file_ids():
        return rows(
            imports.read_documents(Store(spark, out)), "collection_name", "file_id"
        )

    with stopped_before_publishing():
        imports.reload_collections(spark, other_inputs.dir, out)
    assert read_stored_file_ids() == [("x", 1), ("y", 2), ("z", 3)]
    for _ in range(2):
        report_df = imports.reload_collections(spark, other_inputs.dir, out)
        assert rows(report_df) == [
            ("x", 5, ["c"], 1, 1, 0),
            ("y", 2, ["a"], 1, 0, 1),
            ("z", 3, ["a"], 1, 0, 0),
        ]
        assert read_stored_file_ids() == [("x", 5), ("y", 2), ("z", 3)]
    assert rows(Store(spark, out).read("quarantined_files"), "file_id") == [(6,)]


def test_reload_does_not_replace_newer_file_with_older(
    spark, inputs, other_inputs, out
):
    imports.reload_collections(
        spark, inputs.add("import_files", [(9, "x", "new\n1\n")]).dir, out
    )
    report_df = imports.reload_collections(
        spark, other_inputs.add("import_files", [(3, "x", "old\n1\n2\n")]).dir, out
    )
    assert rows(report_df) == [("x", 9, ["new"], 1, 2, 0)]
    assert rows(imports.read_documents(Store(spark, out)), "file_id") == [(9,)]


def test_json_preserves_integer_precision_and_duplicate_column_values(spark, inputs):
    inputs.add(
        "import_files",
        [(1, "x", "big,a,%s,a,zero\n9007199254740993, +07 ,-1.50,x,-00\n")],
    )
    ((text,),) = rows(imports.collections_as_json(spark, inputs.dir), "document")
    assert text == '{"big":9007199254740993,"a":[7,"x"],"%s":-1.5,"zero":-0}'


def test_previous_validation_result_is_reused_only_when_fingerprint_matches(
    spark, inputs
):
    inputs.add(
        "weather_archives",
        [(i, 1, "humidity", hour(0), make_zip({"a.csv": "x"})) for i in (1, 2, 3)],
    )
    df = read_table(spark, inputs.dir, "weather_archives")
    prior_df = df.filter("archive_id < 3").selectExpr(
        "archive_id",
        "if(archive_id = 1, xxhash64(zip_bytes), 0) AS fingerprint",
        "'remembered' AS problem",
    )
    assert rows(validate_archives(df, prior_df), "archive_id", "problem") == [
        (1, "remembered"),
        (2, None),
        (3, None),
    ]


def test_documents_serialize_to_json_objects_with_typed_numbers(spark, inputs):
    inputs.add("import_files", [(1, "x", '"[a ""b""]",n,e\n"[x]\n\\",007,\n')])
    ((text,),) = rows(imports.collections_as_json(spark, inputs.dir), "document")
    assert json.loads(text) == {'[a "b"]': "[x]\n\\", "n": 7, "e": ""}

import os
from pathlib import Path

import pytest

from foreglass.plans import forecasting, imports, preparation, provider, weather
from foreglass.runtime import create_local_df
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.labelled import scan_labelled_folder
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table
from foreglass.sources.text_files import scan_csv, scan_wide_csv, write_csv, write_json
from foreglass.streaming.observations import refresh_observations
from tests.support import (
    make_full_days,
    hour,
    make_response_body,
    rows,
    settings,
    make_sheet,
    make_zip,
)


def write_file(path: Path, content: str | bytes, modified: int | None = None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    if modified:
        os.utime(path, (modified, modified))


def test_csv_round_trip_preserves_values(spark, out):
    texts = [
        'a, "b"',
        " padded ",
        "é😀",
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "#hash",
        "null",
        None,
    ]
    input_rows = [(text, hour(2), 0.1 + 0.2 if text else None) for text in texts]
    df = create_local_df(
        spark, input_rows, "`a name` string, at timestamp_ntz, val double"
    )
    assert rows(write_csv(df, out)) == rows(df)


def test_json_documents_keep_null_fields(spark, out):
    write_json(create_local_df(spark, [(1, None)], "a int, b string"), out)
    assert (
        "".join(path.read_text() for path in Path(out).glob("*.json"))
        == '{"a":1,"b":null}\n'
    )


def test_scan_csv_uses_inferred_or_explicit_schema(spark, tmp_path):
    write_file(tmp_path / "1.csv", "n,text\n1,a\n")
    write_file(tmp_path / "2.csv", "n,text\n2,\n")
    assert scan_csv(spark, str(tmp_path)).dtypes == [("n", "int"), ("text", "string")]
    df = scan_csv(spark, str(tmp_path), "level double, note string")
    assert (df.columns, rows(df)) == (["level", "note"], [(1.0, "a"), (2.0, None)])


def test_wide_csv_is_unpivoted_with_optional_city_filter(spark, tmp_path):
    write_file(
        tmp_path / "a.csv",
        make_sheet("datetime,St. Anne,B", (2, 1.5, "NaN")) + "never,1,2\n",
    )
    anne_row = ("St. Anne", "humidity", hour(2), 1.5)
    other_row = ("B", "humidity", hour(2), None)
    assert rows(scan_wide_csv(spark, str(tmp_path), "humidity")) == [
        other_row,
        anne_row,
    ]
    assert rows(scan_wide_csv(spark, str(tmp_path), "humidity", ["St. Anne"])) == [
        anne_row
    ]
    assert rows(scan_wide_csv(spark, str(tmp_path), "humidity", ["Nowhere"])) == []


def test_each_wide_csv_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(
        tmp_path / "humidity.csv",
        "\ufeff\n" + make_sheet("t,A,B", (1, 1, 2), (2, 1), (3, 1, 2, 3)),
    )
    write_file(
        tmp_path / "measure=wind é/2.csv",
        make_sheet('t,B,A,a,"C, D"', (1, 3, 4, 5, 6)).replace("\n", "\r\n"),
    )
    expected = [
        ("A", "humidity", 1),
        ("B", "humidity", 2),
        *zip(["B", "A", "a", "C, D"], ["wind é"] * 4, range(3, 7)),
    ]
    assert rows(
        scan_wide_csv(spark, str(tmp_path)), "city", "measure", "val"
    ) == sorted(expected)


def test_wide_csv_header_applies_to_all_input_splits(spark, tmp_path):
    write_file(
        tmp_path / "humidity.csv",
        make_sheet("t,A,B", *((i, i, -i) for i in range(200))),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert rows(scan_wide_csv(spark, str(tmp_path), cities=["A"]), "val") == [
            (i,) for i in range(200)
        ]


def test_same_named_files_in_different_folders_are_both_loaded(spark, tmp_path, out):
    write_file(tmp_path / "import_files/collection_name=x/20240310.csv", "a\n1\n")
    imports.load_collections(spark, str(tmp_path), out)
    write_file(tmp_path / "import_files/collection_name=y/20240310.csv", "a\n2\n")
    loaded_df = imports.load_collections(spark, str(tmp_path), out)
    assert rows(loaded_df, "collection_name", "text_value") == [("x", "1"), ("y", "2")]


def test_file_ids_follow_numeric_name_order_and_must_be_unique(spark, tmp_path):
    numbers = [0, 1, 2, 9, 10, 20240310, 20240310235959, 10**17 - 1]
    for number in numbers:
        write_file(tmp_path / f"import_files/{number % 3}/{number}.csv", str(number))
    assert [
        int(body) for *_, body in rows(read_table(spark, str(tmp_path), "import_files"))
    ] == numbers
    for folder in "ab":
        write_file(tmp_path / f"import_files/{folder}/file_id=5.csv", "a")
    with pytest.raises(ValueError, match="2 files have the file_id 5"):
        read_table(spark, str(tmp_path), "import_files")


def test_loads_latest_valid_archive_per_feed_and_quarantines_empty_archive(
    spark, tmp_path, out
):
    for feed_id, number, city in [(1, 1, "Old"), (1, 2, "New"), (2, 1, "Other")]:
        content = make_zip({"a.csv": make_sheet(f"t,{city}", (1, 1))})
        write_file(
            tmp_path
            / f"weather_archives/feed_id={feed_id}/measure=humidity/{number}.zip",
            content,
        )
    write_file(tmp_path / "weather_archives/feed_id=2/measure=humidity/2.zip", b"")
    assert rows(weather.daily_weather_load(spark, str(tmp_path), out), "city") == [
        ("New",),
        ("Other",),
    ]
    assert rows(
        Store(spark, out).read("quarantined_archives"), "feed_id", "zip_bytes"
    ) == [(2, b"")]
    assert rows(weather.archive_manifest(spark, str(tmp_path)), "status") == [
        ("ok",)
    ] * 3 + [("unreadable",)]


def test_empty_response_is_marked_unreadable(spark, tmp_path):
    write_file(
        tmp_path / "provider_responses/city=A%2F é+/1.json",
        make_response_body(*make_full_days(3)),
    )
    write_file(tmp_path / "provider_responses/city=A%2F é+/2.json", "")
    assert rows(
        provider.validate_provider_responses(spark, str(tmp_path)), "verdict"
    ) == [("ok",), ("unreadable",)]


def test_splittable_reader_flags_malformed_records(spark, tmp_path):
    write_file(tmp_path / "a.csv", "a,b,c,d,e,f,class\n1,2,3,NaN,x,6,1\n1,2\n")
    assert rows(scan_labelled_folder(spark, str(tmp_path))) == [
        (1.0, 2.0, None, None, None, None, None, "1,2"),
        (1.0, 2.0, 3.0, None, "x", 6.0, 1.0, None),
    ]


def test_weather_load_infers_measure_from_archive_name(spark, tmp_path):
    for measure, value in {"temperature": 11, "humidity": 70}.items():
        write_file(
            tmp_path / f"weather_archives/{measure}.csv.zip",
            make_zip({"a.csv": make_sheet("time,A", (1, value))}),
        )
    assert rows(weather.daily_weather_load(spark, str(tmp_path))) == [
        ("A", hour(1), 11.0, 70.0)
    ]


def test_partition_columns_are_parsed_from_raw_file_paths(spark, tmp_path):
    folder = (
        tmp_path
        / "provider_responses/city=A%2FB+é/fetched_at=2024-03-10 02%3A00/periods=24"
    )
    write_file(folder / "response_id=17.json", make_response_body(*make_full_days(2)))
    write_file(folder / "notes.txt", "not a response")
    responses_df = read_table(spark, str(tmp_path), "provider_responses")
    assert rows(responses_df.drop("body")) == [(17, "A/B+é", hour(2), 24)]
    ((prediction,),) = rows(
        provider.provider_forecast_documents(spark, str(tmp_path)), "prediction"
    )
    assert len(prediction) == 24


def test_unnumbered_files_are_ordered_by_modification_time(spark, tmp_path, out):
    write_file(
        tmp_path / "weather_files/z/humidity.csv",
        make_sheet("time,A", (1, 1), (2, 1)),
        modified=1000,
    )
    write_file(
        tmp_path / "weather_files/a/humidity.csv",
        make_sheet("time,A", (2, 2)),
        modified=2000,
    )
    assert rows(
        refresh_observations(spark, str(tmp_path), out), "observed_at", "val"
    ) == [(hour(1), 1), (hour(2), 2)]


def test_training_sets_are_independent_of_input_directory_and_modification_time(
    spark, tmp_path
):
    body = "a,b,c,d,e,f,class\n" + "".join(
        f"{i},2,3,4,x,6,{int(i % 4 == 0)}\n" for i in range(40)
    )
    write_file(tmp_path / "here/pair_files/part.csv", body, modified=1000)
    write_file(tmp_path / "there/pair_files/part.csv", body, modified=2000)
    first, second = (
        rows(preparation.prepare_training_sets(spark, str(tmp_path / folder)))
        for folder in ("here", "there")
    )
    assert first == second and len(first) == 40


def test_import_infers_collection_from_file_name_and_replaces_invalid_utf8(
    spark, tmp_path
):
    write_file(tmp_path / "import_files/permits.csv", b"note\ncaf\xe9\n")
    loaded_df = imports.load_collections(spark, str(tmp_path))
    assert rows(loaded_df, "collection_name", "text_value") == [
        ("permits", "caf\ufffd")
    ]


def test_store_publishes_versions_atomically(spark, out):
    store = Store(spark, out)
    store.publish(numbers=spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.new_version() as version:
        version.write(numbers=spark.range(2))
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 1
    store.publish(numbers=spark.range(3))
    assert store.read("numbers").count() == 3
    assert store.read_appended("numbers", "id bigint").count() == 4


def test_reading_store_without_versions_raises(spark, tiny_dir, out):
    with pytest.raises(FileNotFoundError):
        Store(spark, out).read("numbers")
    with pytest.raises(FileNotFoundError):
        forecasting.forecast_stored_models(spark, tiny_dir, model_store=out)


def upsert_batches(spark, out, table, batches):
    store = Store(spark, out)
    for batch in batches:
        with store.new_version() as version:
            table.upsert(store, version, create_local_df(spark, batch, table.schema))
        yield rows(table.read(store))


def test_upsert_is_last_write_wins_and_supports_deletes(spark, out):
    table = KeyedTable(
        "t",
        "k int, v int",
        ["k"],
        removed_if="v IS NULL",
        day="date_from_unix_date(k % 3)",
    )
    batches = [
        [(1, 1), (2, 1)],
        [(1, 2), (3, 2)],
        [(1, None)],
        [(2, None), (4, 4)],
        [(1, 5)],
        [],
    ]
    expected = {}
    for batch, stored_rows in zip(batches, upsert_batches(spark, out, table, batches)):
        expected |= dict(batch)
        assert stored_rows == sorted(
            (k, v) for k, v in expected.items() if v is not None
        )
    assert not any(
        "v000001" in path for path in table.read(Store(spark, out)).inputFiles()
    )


def test_upsert_with_order_column_ignores_stale_updates(spark, out):
    table = KeyedTable("t", "k int, v int, age int", ["k"], order=["age"])
    *_, stored_rows = upsert_batches(
        spark, out, table, [[(1, None, 5)], [(1, 1, 1)], [(1, 2, 2)], [(1, 3, 3)]]
    )
    assert stored_rows == [(1, None, 5)]


def test_upserts_do_not_read_or_rewrite_unaffected_day_partitions(spark, out):
    table = KeyedTable(
        "t", "k int, age int", ["k"], order=["age"], day="date_from_unix_date(k)"
    )
    store, original_contents = Store(spark, out), {}
    for n in range(20):
        with store.new_version() as version:
            table.upsert(
                store,
                version,
                create_local_df(spark, [(n, n), (n + 1, n)], table.schema),
            )
        updated_days = {f"1970-01-{k + 1:02d}" for k in (n, n + 1)}
        assert {
            path.name[-10:] for path in Path(version.path("")).glob("*/*=*")
        } == updated_days
        # Corrupt the completed day partition so that any later batch that reads it fails.
        for path in Path(out, version.read_note("t")[min(updated_days)]).glob(
            "*.parquet"
        ):
            original_contents[path] = path.read_bytes()
            path.write_bytes(b"unreadable")
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert rows(table.read(store)) == [(k, min(k, 19)) for k in range(21)]
    assert (
        "Exchange"
        not in table.read(store)._jdf.queryExecution().executedPlan().toString()
    )

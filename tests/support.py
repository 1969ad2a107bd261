"""Helpers for building small input tables and comparing results. All hand-written test rows are synthetic."""

import io
import json
import math
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreglass.sources import filesystem
from foreglass.sources.tables import TABLES

START = datetime(2024, 3, 10)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


class Inputs:
    """A directory of input tables. Each ``add`` call appends one Parquet file to a table."""

    def __init__(self, path: Path):
        self.path = path
        self.dir = str(path)

    def add(self, table: str, rows) -> "Inputs":
        schema = to_arrow_schema(StructType.fromDDL(TABLES[table].schema))
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
        table_dir = self.path / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
        return self


@contextmanager
def stopped_before_publishing(marker_part: str = ""):
    """Inject a failure after a job writes its tables but before it publishes them, and expect the job to raise."""
    write_text = filesystem.write_text

    def failing_write_text(spark, location, text=""):
        if "/_published/" in location and marker_part in location:
            raise OSError("stopped by the test")
        write_text(spark, location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "write_text", failing_write_text)
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def make_readings(
    series: dict[tuple[str, str], list], first_hour: int = 0, first_id: int = 1
) -> list[tuple]:
    """Build one reading per hour for each (city, measure)."""
    rows = [
        (*key, hour(first_hour + i), value)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    return [
        (first_id + i, *row, row[2] + timedelta(days=1)) for i, row in enumerate(rows)
    ]


def model(model_id, city="A", measure="temperature", **overrides) -> tuple:
    """Build an ARIMA model row that forecasts a constant 10 by default."""
    row = {
        "trained_at": hour(0),
        "last_hour": hour(0),
        "d": 1,
        "intercept": 0.0,
        "ar": [],
        "ma": [],
        "sigma2": 1.0,
        "tail_values": [10.0],
        "tail_residuals": [],
    }
    return (model_id, city, measure, *(row | overrides).values())


def make_sheet(header: str, *records: tuple) -> str:
    """Build CSV text, converting the first field of each record from an hour offset to a timestamp."""
    return (
        "\n".join(
            [
                header,
                *(
                    ",".join([str(hour(offset)), *map(str, cells)])
                    for offset, *cells in records
                ),
            ]
        )
        + "\n"
    )


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_entry(hour_offset: float, temp=1.0, humidity=50) -> dict:
    return {
        "time": hour(hour_offset).strftime("%Y-%m-%d %H:%M"),
        "temp_c": temp,
        "humidity": humidity,
    }


def make_response_body(*days) -> str:
    """Build a provider JSON response. Each day is a list of hourly entries; other values are serialised as is."""
    return json.dumps(
        {
            "forecast": {
                "forecastday": [{"hour": d} if isinstance(d, list) else d for d in days]
            }
        }
    )


def make_full_days(n_days: int, temp=1.0) -> list[list[dict]]:
    return [
        [make_entry(24 * day + i, temp) for i in range(24)] for day in range(n_days)
    ]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def query_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), query_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column order, types and rows."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal regardless of order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, (list, dict)) else value

    return [(value is not None, to_sortable(value)) for value in row]


def _type_name(arrow_type: pa.DataType):
    if pa.types.is_list(arrow_type):
        return [_type_name(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return {field.name: _type_name(field.type) for field in arrow_type}
    return str(arrow_type)

import csv
import io
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foreglass.functions import clock
from foreglass.functions.csv_text import csv_cells, split_csv_rows
from foreglass.functions.numbers import binary_class, parse_number, round_to_float
from foreglass.runtime import create_local_df
from tests import brute_force
from tests.support import records


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [
        row["result"]
        for row in records(df.select(column_fn(F.col("x")).alias("result")))
    ]


def split_csv(text):
    return F.transform(split_csv_rows(text), csv_cells)


@st.composite
def csv_files(draw):
    cells = st.text(alphabet='a ,"\\\n\r\té😀', max_size=5)
    text = io.StringIO()
    writer = csv.writer(
        text, quoting=draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    )
    for row in draw(st.lists(st.lists(cells, min_size=1, max_size=4), max_size=5)):
        writer.writerow(row)
        text.write(draw(st.sampled_from(["", "\n", "\r\n"])))
    return draw(st.sampled_from(["", "\ufeff"])) + text.getvalue()


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(csv_files(), min_size=10, max_size=20))
def test_csv_parsing_matches_standard_library(spark, files):
    assert evaluate(spark, split_csv, files) == [
        brute_force.parse_csv(text) for text in files
    ]


def test_long_quoted_cell_does_not_overflow_stack(spark):
    cell = 'say "hi",\n' * 100_000
    assert evaluate(spark, split_csv, ['"' + cell.replace('"', '""') + '",1']) == [
        [[cell, "1"]]
    ]


def test_unescaped_quote_inside_cell_does_not_merge_rows(spark):
    assert evaluate(spark, split_csv, ['5" pipe,1\n6" pipe,2']) == [
        [['5" pipe', "1"], ['6" pipe', "2"]]
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"007": 7.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1e999",
        "1,5",
        "1\n",
        "\t1",
        "١",
        "-",
        None,
    ]
    assert evaluate(spark, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_class_labels_round_half_away_from_zero(spark):
    values = [
        0.0,
        0.49999999999999994,
        0.5,
        -0.4,
        -0.5,
        0.9999999,
        1.5,
        2.5,
        math.inf,
        None,
    ]
    assert evaluate(spark, round_to_float, values, "double") == [
        0,
        0,
        1,
        0,
        -1,
        1,
        2,
        3,
        math.inf,
        None,
    ]
    assert evaluate(spark, binary_class, [*values, math.nan], "double") == [
        0,
        0,
        1,
        0,
        None,
        1,
        *[None] * 5,
    ]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00",
        "2024-03-10 24:00",
        "2024-3-10 02:00",
        "2024-03-10T02:00",
        "2024-03-10 02:00 ",
    ]
    parsed = evaluate(
        spark,
        lambda x: clock.parse_time(x, clock.MINUTE_FORMAT),
        ["2024-03-10 02:00", *invalid],
    )
    assert parsed == [datetime(2024, 3, 10, 2), *[None] * len(invalid)]


def test_hour_offsets_from_midnight_handle_leap_day(spark):
    def format_step(step):
        return clock.format_hour(
            clock.add_hours(
                clock.day_start(clock.time_literal("2024-02-28 13:45")), step
            )
        )

    assert evaluate(spark, format_step, [0, 47], "int") == [
        "2024-02-28 00:00",
        "2024-02-29 23:00",
    ]


def test_minutes_between_floors_positive_and_negative_intervals(spark):
    noon = datetime(2024, 3, 10, 12)
    end_times = [
        noon.replace(second=59),
        noon.replace(hour=11, minute=59, second=59),
        noon.replace(hour=1),
    ]
    df = create_local_df(
        spark, [(noon, end) for end in end_times], "a timestamp_ntz, b timestamp_ntz"
    )
    assert [row[0] for row in df.select(clock.minutes_between("a", "b")).collect()] == [
        0,
        -1,
        -660,
    ]

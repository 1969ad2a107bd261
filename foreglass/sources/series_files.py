"""Parse training files: single-column CSV files of hourly values without timestamps, oldest first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.functions.csv_text import csv_cells
from foreglass.functions.numbers import parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.sources.csv_records import split_files


def parse_series_values(files: DataFrame, output_col: str = "val") -> DataFrame:
    """Return one row per record that is a single number, with the value in ``output_col`` regardless of the header.

    ``record_no`` counts all records in the file, while ``seq`` counts only the numeric ones and has no gaps.
    Both are derived from array positions, which avoids a shuffle.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    indexed_values = (
        "transform(numbers, (number, i) -> struct(i + 1L AS record_no, number AS val))"
    )
    return (
        _with_numbers(files)
        .selectExpr(
            *passthrough_cols,
            f"posexplode(filter({indexed_values}, item -> item.val IS NOT NULL))",
        )
        .selectExpr(
            *passthrough_cols,
            "pos + 1L AS seq",
            "col.record_no",
            f"col.val AS `{output_col}`",
        )
    )


def parse_series_arrays(files: DataFrame, output_col: str) -> DataFrame:
    """Return each file's numeric values as an ordered array in ``output_col``, dropping files that have none."""
    series = _with_numbers(files).withColumn(
        output_col, evaluate_once(F.array_compact("numbers"))
    )
    return series.drop("numbers").filter(F.size(output_col) > 0)


def _with_numbers(files: DataFrame) -> DataFrame:
    # Only quoted records need CSV parsing. Multi-cell records are rejoined with commas, so they parse to null.
    unquoted = F.transform(
        "records",
        lambda text: F.when(
            text.contains('"'), F.array_join(csv_cells(text), ",")
        ).otherwise(text),
    )
    numbers = evaluate_once(F.transform(unquoted, parse_number))
    return (
        split_files(files)
        .select("*", numbers.alias("numbers"))
        .drop("header", "records")
    )

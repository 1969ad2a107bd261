"""Parse sheets: wide CSV files for a single measure, with a timestamp column followed by one column per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import SECOND_FORMAT, parse_time
from foreglass.functions.csv_text import drop_first, csv_cells
from foreglass.functions.numbers import parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.sources.csv_records import parse_csv_records

# Deduplication order for a city and timestamp: prefer the latest file, then the last record, then the last column.
CELL_ORDER = ["file_id", "record_no", "column_no"]

_RAW_RECORD_COLUMNS = ("header", "text", "cells", "ragged")


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Return one row per record. ``observed_at`` is null if the record is ragged or its timestamp is invalid."""
    return with_observed_at(parse_csv_records(sheets))


def with_observed_at(records: DataFrame) -> DataFrame:
    """Add ``observed_at`` to CSV records."""
    return records.select(
        "*", evaluate_once(_parse_record_time(F.col("cells"))).alias("observed_at")
    )


def has_valid_record() -> Column:
    """Check whether a file in ``split_files`` output has a valid record, short-circuiting on the first match."""
    return F.exists(
        "records", lambda text: _parse_record_time(csv_cells(text)).isNotNull()
    )


def sheet_cells(records: DataFrame) -> DataFrame:
    """Unpivot valid records to one row per city column, with ``column_no``, ``city`` and ``val``.

    ``val`` is null for non-numeric cells.
    """
    passthrough_cols = [
        name for name in records.columns if name not in _RAW_RECORD_COLUMNS
    ]
    named_cells = drop_first(F.arrays_zip("header", "cells"))
    return (
        records.filter("observed_at IS NOT NULL")
        .select(*passthrough_cols, F.posexplode(named_cells).alias("position", "cell"))
        .select(
            *passthrough_cols,
            F.expr("position + 2 AS column_no"),
            F.expr("cell.header AS city"),
            parse_number(F.col("cell.cells")).alias("val"),
        )
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their raw text and a rejection ``reason``."""
    return (
        records.filter("observed_at IS NULL")
        .withColumn("reason", F.expr("if(ragged, 'ragged', 'bad_time')"))
        .drop("header", "cells", "ragged", "observed_at")
    )


def _parse_record_time(cells: Column) -> Column:
    return F.when(
        F.array_size(cells) == F.array_size("header"),
        parse_time(F.get(cells, 0), SECOND_FORMAT),
    )

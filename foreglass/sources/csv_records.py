"""Parse CSV records from a DataFrame that holds one file per row in its ``body`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.functions.csv_text import drop_first, csv_cells, split_csv_rows
from foreglass.functions.reuse import evaluate_once


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``header`` array of column names and a ``records`` array of raw record strings.

    Empty files have a null header.
    """
    split_df = files.select(
        "*", evaluate_once(split_csv_rows(F.col("body"))).alias("records")
    ).drop("body")
    return split_df.withColumns(
        {"header": csv_cells(F.get("records", 0)), "records": drop_first("records")}
    )


def explode_records(split_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode ``split_files`` output to one row per record, with ``record_no``, ``text``, ``cells`` and ``ragged``.

    ``record_no`` is 1-based. A record is ragged if its cell count differs from the header's.
    """
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    passthrough_cols = [name for name in split_df.columns if name != "records"]
    return (
        split_df.select(*passthrough_cols, explode("records").alias("position", "text"))
        .select("*", evaluate_once(csv_cells(F.col("text"))).alias("cells"))
        .selectExpr(
            *passthrough_cols,
            "position + 1L AS record_no",
            "text",
            "cells",
            "array_size(cells) <> array_size(header) AS ragged",
        )
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its file's ``header`` and other columns."""
    return explode_records(split_files(files))

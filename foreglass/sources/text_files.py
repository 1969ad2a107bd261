"""Read and write directories of CSV and JSON Lines files with Spark's built-in data sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreglass.functions.clock import SECOND_FORMAT
from foreglass.functions.csv_text import csv_cells
from foreglass.functions.reuse import evaluate_once
from foreglass.runtime import materialize
from foreglass.sources.filesystem import uri_to_path
from foreglass.sources.raw_files import extract_path_column
from foreglass.sources.sheets import sheet_cells, with_observed_at

# RFC 4180 in UTF-8 with a header. Spark's defaults would escape with backslashes and trim cells.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None, **options
) -> DataFrame:
    """Read a directory of CSV files that have the same columns.

    With a schema, the header is skipped and columns are matched by position. Without one, names come
    from the header and types are inferred. Files of any size are splittable across tasks, unless
    ``multiLine=True`` is passed to allow line breaks inside cells.
    """
    reader = spark.read.options(**_CSV_DIALECT | options)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.schema(schema).csv(path)
    )


def scan_wide_csv(
    spark: SparkSession,
    path: str,
    measure: str | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot wide CSV files of any size to ``city, measure, observed_at, val``, using each file's own header.

    Files are split across tasks at line boundaries, so cells must not contain line breaks. Records that are ragged
    or have an invalid timestamp are dropped. If ``measure`` is not given, it is derived from each file's path.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).filter("value <> ''")
    first_lines = (
        lines.filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "place").alias("header_text"))
        .withColumn("path", uri_to_path(F.col("file_path")))
    )
    headers = first_lines.select(
        "file_path",
        "header_text",
        csv_cells(F.col("header_text")).alias("header"),
        (extract_path_column("measure") if measure is None else F.lit(measure)).alias(
            "measure"
        ),
    )
    if cities is not None:
        headers = headers.filter(F.exists("header", lambda name: name.isin(*cities)))
    records = (
        lines.select("_metadata.file_path", "value")
        .join(materialize(headers, "headers"), "file_path")
        .filter("value <> header_text")
        .select(
            "measure", "header", evaluate_once(csv_cells(F.col("value"))).alias("cells")
        )
    )
    cells = sheet_cells(with_observed_at(records)).select(
        "city", "measure", "observed_at", "val"
    )
    return cells if cities is None else cells.filter(F.col("city").isin(*cities))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header and nulls as empty cells, then read it back."""
    format_options = {"timestampNTZFormat": SECOND_FORMAT, "lineSep": "\n"}
    df.write.options(**_CSV_DIALECT | format_options).csv(path)
    return scan_csv(df.sparkSession, path, df.schema, multiLine=True, **format_options)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields, then read it back."""
    df.write.json(path, ignoreNullFields=False)
    return scan_json(df.sparkSession, path, df.schema)


def scan_json(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read JSON Lines files with an explicit schema."""
    return spark.read.schema(schema).json(path)

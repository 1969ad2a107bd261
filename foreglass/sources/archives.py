"""Validate and extract zip archives of CSV sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreglass.functions.unzip import CONTENT_COLUMNS, find_problems, unzip_batches

VALIDATION_RESULT_SCHEMA = "archive_id bigint, fingerprint bigint, problem string"


def validate_archives(archives: DataFrame, previous_results: DataFrame) -> DataFrame:
    """Replace ``zip_bytes`` with a ``fingerprint`` hash and a ``problem`` column, set if the archive is unreadable.

    Archives that match ``previous_results`` on ID and fingerprint reuse that result and are not extracted again.
    """
    known_results = previous_results.selectExpr(
        "archive_id", "fingerprint", "problem", "true AS is_known"
    )
    joined = archives.withColumn("fingerprint", F.xxhash64("zip_bytes")).join(
        known_results, known_results.columns[:2], "left"
    )
    new_problem = F.arrow_udf(find_problems, "string")(
        F.when(F.isnull("is_known"), F.col("zip_bytes"))
    )
    return joined.withColumn(
        "problem", F.nvl2("is_known", "problem", new_problem)
    ).drop("zip_bytes", "is_known")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Replace ``zip_bytes`` with ``n_members``, ``sheet_bytes`` and ``sheets`` (the CSV members as text).

    Truncated archives and checksum failures are reported in ``problem`` instead of failing the job.
    """
    schema = StructType(
        archives.drop("zip_bytes").schema.fields
        + StructType.fromDDL(CONTENT_COLUMNS).fields
    )
    return archives.mapInArrow(unzip_batches, schema)


def explode_sheets(
    unpacked_archives: DataFrame, keep_empty_archives: bool = False
) -> DataFrame:
    """Return one row per sheet, with its 1-based position in the archive as ``sheet_no`` and its text as ``body``."""
    explode = F.posexplode_outer if keep_empty_archives else F.posexplode
    sheets = unpacked_archives.select(
        "*", explode("sheets").alias("sheet_no", "body")
    ).drop("sheets")
    return sheets.withColumn("sheet_no", F.expr("sheet_no + 1"))

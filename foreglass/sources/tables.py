"""Input table schemas and readers.

Each table is stored as ``<name>.parquet`` in the input directory, either as a single file or as a
directory of files. Tables with one row per raw file may instead be a ``<name>`` directory of those
files. When several rows are versions of the same entity, the highest ID is the latest.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foreglass.sources import filesystem, raw_files

_BYTES_PER_MICRO_BATCH = 256 << 30


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and, for raw file tables, the file suffix and whether newer files supersede older ones."""

    schema: str
    file_suffix: str | None = None
    superseding: bool = True


_READINGS = TableSpec(
    "reading_id bigint, city string, measure string, observed_at timestamp_ntz, val double, delivered_at timestamp_ntz"
)
TABLES = {
    "readings": _READINGS,
    "later_readings": _READINGS,
    "weather_files": TableSpec(
        "file_id bigint, feed_id bigint, measure string, delivered_at timestamp_ntz, body string",
        "csv",
    ),
    "weather_archives": TableSpec(
        "archive_id bigint, feed_id bigint, measure string, delivered_at timestamp_ntz, zip_bytes binary",
        "zip",
    ),
    "series_files": TableSpec(
        "file_id bigint, city string, measure string, body string", "csv"
    ),
    "arima_models": TableSpec(
        "model_id bigint, city string, measure string, trained_at timestamp_ntz, last_hour timestamp_ntz,"
        " d int, intercept double, ar array<double>, ma array<double>, sigma2 double,"
        " tail_values array<double>, tail_residuals array<double>"
    ),
    "provider_responses": TableSpec(
        "response_id bigint, city string, fetched_at timestamp_ntz, periods int, body string",
        "json",
    ),
    "forecast_requests": TableSpec(
        "request_id bigint, city string, service string, periods int, requested_at timestamp_ntz"
    ),
    "import_files": TableSpec(
        "file_id bigint, collection_name string, body string", "csv"
    ),
    "residue_pairs": TableSpec(
        "pair_id bigint, pssm_r1_m1_r int, pssm_central_0_q int, pssm_r2_m1_c int, pssm_r2_m2_r int,"
        " predsa_r1_m2 string, pssm_r2_1_e int, class_label int"
    ),
    "pair_files": TableSpec("file_id bigint, body string", "csv", superseding=False),
    "holdout_scores": TableSpec(
        "example_id bigint, run_name string, class_label double, prediction double, score double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet or from a directory of raw files."""
    if _is_raw_folder(spark, data_dir, name):
        return read_folder(spark, f"{data_dir}/{name}", name)
    return spark.read.schema(TABLES[name].schema).parquet(f"{data_dir}/{name}.parquet")


def read_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a directory of CSV, zip or JSON files as the named table, with one row per file, including empty files.

    See ``raw_files.as_table`` for how columns are derived. Raises ``ValueError`` on duplicate file IDs.
    """
    spec = TABLES[name]
    files = raw_files.with_empty_files(
        raw_files.scan(spark.read, folder, spec.file_suffix)
    )
    return raw_files.require_unique_ids(
        raw_files.as_table(files, folder, spec.schema, spec.superseding)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into micro-batches of bounded size."""
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
    # By default, the file source ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if _is_raw_folder(spark, data_dir, name):
        folder, spec = f"{data_dir}/{name}", TABLES[name]
        files = raw_files.scan(reader, folder, spec.file_suffix)
        return raw_files.as_table(files, folder, spec.schema, spec.superseding)
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(TABLES[name].schema).parquet(path)


def _is_raw_folder(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        TABLES[name].file_suffix is not None
        and not filesystem.exists(spark, f"{data_dir}/{name}.parquet")
        and filesystem.exists(spark, f"{data_dir}/{name}")
    )

"""Read a directory of raw files as a table with one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreglass.runtime import create_local_df
from foreglass.sources import filesystem

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_STEM = "regexp_extract(path, '/([^/.]*)[^/]*$')"
# Default SQL expression for each column, used when the path has no matching partition directory.
_COLUMN_DEFAULTS = {
    "measure": _FILE_STEM,
    "collection_name": _FILE_STEM,
    "city": "''",
    "feed_id": "'0'",
    "periods": "'72'",
    "delivered_at": "string(modificationTime)",
    "fetched_at": "string(modificationTime)",
}
# Bits left in a 64-bit ID after the sign bit and the six bits that encode the file number's bit length.
_ID_BITS = 57


def scan(reader, folder: str, suffix: str) -> DataFrame:
    """Load files recursively with a batch or streaming reader. Spark skips zero-byte files."""
    return reader.load(
        folder,
        "binaryFile",
        _SCHEMA,
        pathGlobFilter=f"*.{suffix}",
        recursiveFileLookup=True,
    )


def with_empty_files(files: DataFrame) -> DataFrame:
    """Add a row for each zero-byte file that a batch scan lists but does not return."""
    spark = files.sparkSession
    # The driver already holds the file listing in memory.
    input_files = create_local_df(spark, zip(files.inputFiles()), "uri string")
    empty_paths = (
        input_files.select(filesystem.uri_to_path(F.col("uri")).alias("path"))
        .join(files, "path", "left_anti")
        .collect()
    )
    if not empty_paths:
        return files
    path_mtimes = [
        (path, filesystem.get_mtime_millis(spark, path)) for (path,) in empty_paths
    ]
    empty_files = create_local_df(spark, path_mtimes, "path string, millis bigint")
    return files.unionAll(
        empty_files.selectExpr("path", "timestamp_millis(millis)", "0L", "binary('')")
    )


def as_table(
    files: DataFrame, folder: str, schema: str, superseding: bool
) -> DataFrame:
    """Map scanned files to a table schema consisting of an ID, metadata columns and the file content.

    The ID is derived from the file's path relative to ``folder``. If ``superseding`` is set, IDs increase with
    the numeric file name, as in ``20240310.csv``, falling back to the modification time. A name such as
    ``file_id=17.csv`` sets the ID explicitly. Metadata columns come from ``extract_path_column``.
    """
    id_field, *metadata_fields, content_field = StructType.fromDDL(schema).fields
    relative_path = F.substr(
        "path", F.lit(len(filesystem.qualify_path(files.sparkSession, folder)) + 1)
    )
    explicit_id = F.regexp_extract(
        relative_path, rf"/{id_field.name}=(-?[0-9]+)\.\w+$", 1
    ).try_cast("bigint")
    derived_id = (
        _monotonic_file_id(F.xxhash64(relative_path))
        if superseding
        else F.xxhash64(relative_path)
    )
    is_text = content_field.dataType.typeName() == "string"
    return files.select(
        F.coalesce(explicit_id, derived_id).alias(id_field.name),
        *(
            extract_path_column(field.name).cast(field.dataType).alias(field.name)
            for field in metadata_fields
        ),
        F.expr("make_valid_utf8(string(content))" if is_text else "content").alias(
            content_field.name
        ),
    )


def extract_path_column(column: str) -> Column:
    """A column's value from a ``column=value`` folder in ``path``, as in ``feed_id=3/measure=humidity/17.zip``.

    Without such a folder, a measure or collection is named by the file, as in ``humidity.csv.zip``, and a time is
    the file's modification time.
    """
    raw_value = f"get(regexp_extract_all(path, '/{column}=([^/]*)/'), 0)"
    return F.expr(
        f"coalesce(try_url_decode(replace({raw_value}, '+', '%2B')), {raw_value}, {_COLUMN_DEFAULTS[column]})"
    )


def require_unique_ids(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` on duplicate file IDs. The check does not read file contents."""
    id_col = df.columns[0]
    if duplicate := df.groupBy(id_col).count().filter("count > 1").first():
        raise ValueError(
            f"{duplicate['count']} files have the {id_col} {duplicate[0]}; give them different names."
        )
    return df


def _monotonic_file_id(path_hash: Column) -> Column:
    """Pack the file number's bit length, the number itself and the truncated path hash into a sortable ID.

    Files without a numeric name use their modification time and the truncated hash instead.
    """
    file_number = F.regexp_extract("path", r"/([0-9]{1,17})\.\w+$", 1).try_cast(
        "bigint"
    )
    n_bits = F.length(F.bin(file_number))
    id_from_number = (
        F.shiftleft(n_bits.cast("bigint"), _ID_BITS)
        + F.call_function("shiftleft", file_number, _ID_BITS - n_bits)
        + F.call_function(
            "shiftrightunsigned", F.shiftrightunsigned(path_hash, 64 - _ID_BITS), n_bits
        )
    )
    id_from_mtime = F.shiftleft(
        F.unix_seconds("modificationTime"), 31
    ) + F.shiftrightunsigned(path_hash, 33)
    return F.coalesce(id_from_number, id_from_mtime)

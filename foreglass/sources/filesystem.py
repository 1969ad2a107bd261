"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as reported by file scans."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_mtime_millis(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to a decoded Hadoop path."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^/]+):///", "$1:/"
    )


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small binary file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_utf8(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_lines(text: str | Column) -> Column:
    """Split text on line feeds."""
    return F.split(clean_utf8(text), "\n")


def document_key() -> Column:
    """Build a composite document key from ``doc_id`` and a hash of ``text``.

    Unlike the id alone, this works as a join key when ids are null or duplicated. It sorts by id.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(clean_utf8("text")).alias("text_hash"))


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    host = F.regexp_extract(clean_utf8(url), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(clean_utf8(url), "://[^/?#]*([^?#]*)", 1)


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it for every array element."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the given zero-based positions. The input array must not be empty."""

    def remove_elements(array: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions),
            lambda i: array[i],
        )

    return bind(items, remove_elements)


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name

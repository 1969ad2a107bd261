"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one header to a whole directory and exposes neither row numbers nor cell
counts. Each delivery has its own header, so it is parsed with these expressions inside the JVM. The
regexes use possessive quantifiers to avoid backtracking and stack growth on very long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_ROW_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n"])"[^"]*+"|"|\r(?!\n))++'
_CELL_PATTERN = r'((?:"[^"]*+")++(?=,)|[^,]*+),'


def split_csv_rows(text: Column) -> Column:
    """Split CSV text into rows, header first, preserving quoted line breaks and skipping empty lines."""
    content = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(content, F.lit(_ROW_PATTERN), 0)


def csv_cells(row: Column) -> Column:
    """Split a CSV row into cells and unquote them, leaving the values otherwise unchanged."""
    raw_cells = F.regexp_extract_all(F.concat(row, F.lit(",")), F.lit(_CELL_PATTERN), 1)
    return F.when(row.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(row, ",")
    )


def drop_first(items: Column | str) -> Column:
    """Drop the first array element, e.g. to get a file's data rows or a header's city names."""
    return F.slice(items, 2, F.array_size(items))


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)

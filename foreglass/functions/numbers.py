"""Expressions for finiteness checks, numeric parsing and rounding to class labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path: nearly all inputs have this form, which is cheaper to match and cannot overflow.
_PLAIN_DECIMAL_PATTERN = r"\A-?+[0-9]{1,300}+\.?+[0-9]{0,8}+\z"


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN gives false, as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return F.when(is_finite(value), value)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces; otherwise return null.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    value = cell.try_cast("double")
    return F.when(cell.rlike(_PLAIN_DECIMAL_PATTERN), value).when(
        cell.rlike(_NUMBER_PATTERN), finite_or_null(value)
    )


def round_to_float(value: Column | str) -> Column:
    """Round to the nearest integer, ties away from zero, and cast to float. NaN and infinities are preserved."""
    return F.round(value).cast("float")


def binary_class(value: Column) -> Column:
    """Return the class, 0 or 1, that a logged value rounds to, or null if it rounds to neither.

    Equivalent to checking ``round_to_float``, but avoids the decimal arithmetic that rounding requires.
    """
    return F.when(F.abs(value) < 0.5, 0).when((value >= 0.5) & (value < 1.5), 1)

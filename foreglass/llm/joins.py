"""Lookup joins that handle heavily skewed join keys."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from foreglass.llm.columns import unique_column_name
from foreglass.runtime import materialize, coalesce_if_tiny

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
_ROWS_PER_FILE = 100_000
_HASH_ENTRY_BYTES = 48
_NUMBER_BYTES = 8
# Text compresses poorly, and a broadcast holds it as task results, rows, a hash table and serialised blocks at once.
_TEXT_WEIGHT = 4
# Scale factor for the broadcast threshold and the rows per salt when ``is_bulky`` is set.
_BULKY_SHARE = 1 / 64


class Lookup:
    """A lookup table materialised in shared scratch storage, with its size computed on demand.

    Tables up to ``BROADCAST_BYTES`` in memory are broadcast to avoid shuffling the left side of the join.
    Larger tables use a shuffle join, with each hot key salted across as many tasks as it needs.

    ``at_most`` is an optional upper bound on the row count. It avoids writing one small file per shuffle partition,
    and skips the size scan when it proves that an all-integer table fits the broadcast threshold.

    Set ``is_bulky`` if the table is larger than the left side, as when joining texts to their ids. Collecting it on
    the driver would save little shuffling, so it gets a much lower broadcast threshold and more salts per hot key.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        at_most: int | None = None,
        is_bulky: bool = False,
    ):
        if at_most is not None:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            df = df.coalesce(max(parallelism, math.ceil(at_most / _ROWS_PER_FILE)))
        self.rows = coalesce_if_tiny(materialize(df, label))
        self.at_most = self.n_rows if at_most is None else at_most
        scale_factor = _BULKY_SHARE if is_bulky else 1
        self._most_bytes = BROADCAST_BYTES * scale_factor
        self._rows_per_salt = math.ceil(ROWS_PER_SALT * scale_factor)

    @property
    def n_rows(self) -> int:
        """The exact number of rows."""
        return self._size.n_rows

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        if all(isinstance(field.dataType, IntegralType) for field in self.rows.schema):
            if (
                self.at_most
                * (_HASH_ENTRY_BYTES + _NUMBER_BYTES * len(self.rows.columns))
                <= self._most_bytes
            ):
                return True
        return (self._size.n_bytes or 0) <= self._most_bytes

    @cached_property
    def _size(self) -> Row:
        # An Observation would avoid this scan, but would leave the session unable to score new MLlib models.
        column_sizes = (
            _width(F.col(field.name), field.dataType) for field in self.rows.schema
        )
        n_bytes = F.sum(sum(column_sizes, F.lit(_HASH_ENTRY_BYTES)))
        return self.rows.agg(
            F.count("*").alias("n_rows"), n_bytes.alias("n_bytes")
        ).first()

    def join(
        self,
        left_df: DataFrame,
        key: str,
        how: str = "inner",
        spread_by: str | None = None,
        like: DataFrame | None = None,
        **aliases: str,
    ) -> DataFrame:
        """Join ``left_df`` on its ``key`` column to the lookup table's first column, which must be unique.

        If ``left_df`` can have duplicate keys, ``spread_by`` names a column that distinguishes those rows for salting.
        Hot keys are detected in ``like`` if given, a DataFrame with the same keys that is cheaper to scan.
        ``aliases`` renames the lookup table's value columns.
        """
        _, *value_cols = self.rows.columns
        lookup_df = self.rows.toDF(
            key, *(aliases.get(name, name) for name in value_cols)
        )
        if self.is_small:
            return left_df.join(F.broadcast(lookup_df), key, how)
        if spread_by:
            return _salted_join(
                left_df,
                lookup_df,
                key,
                how,
                spread_by,
                self._rows_per_salt,
                left_df if like is None else like,
            )
        return left_df.join(lookup_df, key, how)


def _salted_join(
    left_df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    rows_per_salt: int,
    like: DataFrame,
) -> DataFrame:
    n_salts_col = unique_column_name(left_df, "n_salts")
    salt_col = unique_column_name(left_df, "salt")
    salt_counts_df = like.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias(n_salts_col)
    )
    # There is at most one hot key per ``rows_per_salt`` rows. Materialise them so the planner knows their size.
    hot_keys_df = materialize(salt_counts_df.filter(F.col(n_salts_col) > 1), "hot-keys")
    if hot_keys_df.isEmpty():
        return left_df.join(table, key, how)
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    left_df = left_df.join(hot_keys_df, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), n_salts)
    )
    table = table.join(hot_keys_df, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left_df.drop(n_salts_col)
        .join(table.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def _width(value: Column, kind: DataType) -> Column:
    """Estimate the broadcast size of a value in bytes. Arrays are assumed to be numeric."""
    if isinstance(kind, StructType):
        return sum(
            (_width(value[field.name], field.dataType) for field in kind), F.lit(16)
        )
    if isinstance(kind, ArrayType):
        return 24 + 9 * F.coalesce(F.array_size(value), F.lit(0)).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + _TEXT_WEIGHT * F.coalesce(F.octet_length(value), F.lit(0)).cast(
            "long"
        )
    return F.lit(_NUMBER_BYTES)

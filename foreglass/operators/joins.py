"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import hour_start
from foreglass.operators.ordering import preceding_max


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one row per non-null key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise splits
    skewed partitions. It can only split directly after a shuffle, which Spark would skip for a lookup just
    aggregated by the same keys. Packing the join keys into a struct forces that shuffle.
    """
    join_key = F.struct(*keys)
    right_df = lookup_df.withColumn("lookup_key", join_key).drop(*keys)
    return (
        df.withColumn("lookup_key", join_key)
        .join(right_df, "lookup_key", how)
        .drop("lookup_key")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one large row per key, salting every key (including null) across all partitions.

    Lookup rows are replicated only for the salts in use. The ``salt_by`` column should vary within each key.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(n_salts)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def min_max_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that restricts each column to its min/max range in ``df``.

    Apply it to the other side of a join to prune non-matching rows at scan time. The bounds are
    collected as strings to avoid time zone conversion of wall-clock timestamps.
    """
    column_bounds = df.selectExpr(
        *(f"array(string(min({name})), string(max({name})))" for name in columns)
    ).first()
    in_range = F.lit(True)
    for name, bounds in zip(columns, column_bounds):
        in_range &= F.col(name).between(
            *(F.lit(bound).cast(df.schema[name].dataType) for bound in bounds)
        )
    return in_range


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_ts_col: str,
    right_ts_col: str,
    **best: Column,
) -> DataFrame:
    """Add to each left row the maximum of each ``best`` expression over the matching right rows.

    A right row matches if it has the same keys and a timestamp at or before the left row's. Both sides are
    unioned into one timeline, aggregated per key, timestamp and side, and sliced by hour. This keeps the
    cost linear, whereas a range join would pair each left row of a hot key with every earlier right row.
    """
    agg_aliases = {name: f"own_{name}" for name in best}
    left_events = left_df.selectExpr(*keys, left_ts_col, "true AS is_request")
    right_events = right_df.withColumns(best).selectExpr(
        *keys, f"{right_ts_col} AS {left_ts_col}", "false AS is_request", *best
    )
    timeline = (
        right_events.unionByName(left_events, allowMissingColumns=True)
        .groupBy(*keys, left_ts_col, "is_request")
        .agg(*(F.max(name).alias(agg_aliases[name]) for name in best))
        .withColumn("slice", hour_start(left_ts_col))
    )
    matches = preceding_max(
        timeline, keys, [left_ts_col, "is_request"], **agg_aliases
    ).filter("is_request")
    return lookup_join(
        left_df, matches.select(*keys, left_ts_col, *best), [*keys, left_ts_col], "left"
    )

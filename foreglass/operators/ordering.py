"""Order-dependent operators that stay parallel on skewed data.

A window function sorts each group in a single task. These operators instead range-partition the rows
into *slices*, process each slice separately, and combine the results using one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreglass.runtime import materialize

_SLICES_PER_PARTITION = 4
_HISTOGRAM_BITS = 12


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Partial aggregation drops rows before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        # Aggregating columns separately allows hash aggregation; a struct would prevent it.
        latest = rows.groupBy(*keys).agg(
            *(F.max_by(name, order[0]).alias(name) for name in value_cols)
        )
    else:
        latest_struct = F.max_by(F.struct(*value_cols), F.struct(*order)).alias(
            "winner"
        )
        latest = rows.groupBy(*keys).agg(latest_struct).select(*keys, "winner.*")
    return latest.select(*rows.columns)


def slice_by_quantile(rows: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Bucket rows by the quantiles of a numeric column, adding the ascending bucket index as ``slice``.

    Boundaries are estimated from ``like``, which should be cheaper to scan than ``rows`` and have a
    similar distribution. They only affect how balanced the slices are, not the results.
    """
    n_slices = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries = like.approxQuantile(
        column, [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    sliced = Bucketizer(splits=splits, inputCol=column, outputCol="slice").transform(
        rows
    )
    return sliced.withColumn("slice", F.expr("zeroifnull(int(slice))"))


def slice_by_range(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add the range partition id by ``order`` as ``slice``. Materialized because Spark samples the boundaries."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()),
        "slices",
    )


def running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    **sum_cols: str,
) -> DataFrame:
    """Add running totals up to and including each row, specified as ``new_column="summed_column"``.

    Also adds the group's grand total as ``all_<new_column>``. ``rows`` must have a ``slice`` column
    that is non-decreasing in ``order``, and the grouping columns must not be null.
    """
    running_window = _slice_window(group_cols, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_sums = _slice_prefix_aggregates(rows, group_cols, sum_cols, F.sum)
    totals = {
        name: F.sum(column).over(running_window) + F.zeroifnull(name)
        for name, column in sum_cols.items()
    }
    return (
        rows.join(prefix_sums, [*group_cols, "slice"]).withColumns(totals).drop("slice")
    )


def preceding_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    **max_cols: str,
) -> DataFrame:
    """Like ``running_sums``, but add the maximum over the group's preceding rows."""
    preceding_window = _slice_window(group_cols, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = _slice_prefix_aggregates(rows, group_cols, max_cols, F.max)
    maxima = {
        name: F.greatest(F.max(column).over(preceding_window), name)
        for name, column in max_cols.items()
    }
    return (
        rows.join(prefix_maxima, [*group_cols, "slice"])
        .withColumns(maxima)
        .drop("slice")
    )


def bottom_n_filter(rows: DataFrame, order: Sequence[Column], n: int) -> Column:
    """Return a predicate that matches exactly the first ``n`` rows by ``order``.

    ``order`` lists non-null integer columns that together form a unique key. The cutoff is found by
    refining a histogram of at most 4,097 buckets over a few passes, so no input rows are sorted or
    shuffled and ``n`` may be as large as the table.
    """
    if n <= 0 or not order:
        return F.lit(n > 0)
    column = order[0].cast("bigint")
    low = -(2**63)
    high = 2**63 - 1
    while low < high:
        bucket = F.shiftright(
            column, max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        )
        histogram = (
            rows.filter(column.between(low, high))
            .groupBy(bucket)
            .agg(
                F.min(column).alias("low"),
                F.max(column).alias("high"),
                F.count("*").alias("size"),
            )
            .toArrow()
            .to_pydict()
        )
        for low, high, bucket_size in sorted(
            zip(histogram["low"], histogram["high"], histogram["size"])
        ):
            if n <= bucket_size:
                break
            n -= bucket_size
        else:
            return F.lit(True)
        if n == bucket_size:
            return column <= high
    return (column < low) | (
        (column == low) & bottom_n_filter(rows.filter(column == low), order[1:], n)
    )


def _slice_window(group_cols: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*group_cols, "slice").orderBy(*order)


def _slice_prefix_aggregates(
    rows: DataFrame, group_cols: Sequence[str], columns: dict[str, str], agg_fn
) -> DataFrame:
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs = [agg_fn(column).alias(name) for name, column in columns.items()]
    # Spark infers this filter on the other side of the join. Applying it here too allows shuffle reuse.
    summaries = (
        rows.filter("slice IS NOT NULL").groupBy(*group_cols, "slice").agg(*slice_aggs)
    )
    prefix_aggs = {name: agg_fn(name).over(preceding_slices) for name in columns}
    group_aggs = {
        f"all_{name}": agg_fn(name).over(Window.partitionBy(*group_cols))
        for name in columns
    }
    return summaries.withColumns(prefix_aggs | group_aggs)

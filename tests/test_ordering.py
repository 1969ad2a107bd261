import itertools
import random

import pytest
from pyspark.sql import functions as F

from foreglass.operators.joins import as_of_join
from foreglass.operators.ordering import (
    bottom_n_filter,
    latest_per_key,
    running_sums,
    slice_by_quantile,
    slice_by_range,
)
from foreglass.runtime import create_local_df
from tests.support import hour, rows


def test_latest_per_key_keeps_latest_row_even_with_null_value(spark):
    df = create_local_df(
        spark,
        [(1, 1, 9, 5.0), (1, 2, 1, None), (2, 1, 1, 7.0)],
        "k int, a int, b int, v double",
    )
    for order_cols in (["a"], ["a", "b"]):
        assert rows(latest_per_key(df, ["k"], order_cols)) == [
            (1, 2, 1, None),
            (2, 1, 1, 7.0),
        ]


@pytest.mark.parametrize("n", [0, 1, 2, 50, 101, 204, 205, 1000])
def test_bottom_n_filter_is_exact_with_extreme_clustered_and_tied_values(spark, n):
    values = [-(2**63), 2**63 - 1, -1, 0, 1, *range(10**15, 10**15 + 100), *[7] * 100]
    keys = sorted((value, i) for i, value in enumerate(values))
    df = create_local_df(spark, keys[::-1], "a bigint, b int")
    assert rows(df.filter(bottom_n_filter(df, [F.col("a"), F.col("b")], n))) == keys[:n]


@pytest.mark.parametrize("slicing", ["quantile", "range"])
def test_running_sums_carry_across_slices(spark, slicing):
    rng = random.Random(1)
    data = sorted(
        ("hot" if i % 3 else f"g{i % 7}", rng.gauss(0, 1), rng.randrange(9))
        for i in range(2000)
    )
    df = create_local_df(spark, data, "g string, x double, n bigint")
    sliced_df = (
        slice_by_quantile(df, "x", df)
        if slicing == "quantile"
        else slice_by_range(df, ["g", "x"])
    )
    expected = []
    for _, group in itertools.groupby(data, key=lambda row: row[0]):
        group = list(group)
        totals = list(itertools.accumulate(row[2] for row in group))
        expected += [(*row[:2], total, totals[-1]) for row, total in zip(group, totals)]
    assert (
        rows(
            running_sums(sliced_df, ["g"], ["x"], total="n"),
            "g",
            "x",
            "total",
            "all_total",
        )
        == expected
    )


def test_as_of_join_matches_brute_force_scan(spark):
    rng = random.Random(2)
    right_rows = [
        (rng.choice("ab"), hour(rng.randrange(40) / 4), rng.randrange(1000))
        for _ in range(30)
    ]
    left_rows = [
        (i, rng.choice(["a", "b", "c", None]), hour(rng.randrange(-4, 60) / 4))
        for i in range(300)
    ]
    joined_df = as_of_join(
        create_local_df(spark, left_rows, "id int, k string, asked timestamp_ntz"),
        create_local_df(spark, right_rows, "k string, made timestamp_ntz, v int"),
        ["k"],
        "asked",
        "made",
        best=F.col("v"),
    )
    expected = [
        (
            *r,
            max(
                (v for k, ts, v in right_rows if k == r[1] and ts <= r[2]), default=None
            ),
        )
        for r in left_rows
    ]
    assert rows(joined_df) == expected

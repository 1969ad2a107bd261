"""Class counts, row limits, class balancing and train/test splits for labelled data.

Sampling uses predicates on each row's key, so it needs no shuffle. For a given seed, results are
deterministic regardless of row order, cluster size or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.randomness import DEFAULT_SEED, seeded_hash, bernoulli_trial
from foreglass.operators.ordering import bottom_n_filter

CLASSES = (0, 1)
# Fraction of rows used for training, in both the train/test split and the nested validation split.
TRAIN_SHARE = 0.75


def filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    """Keep rows labelled 0 or 1, dropping null and other labels."""
    return rows.filter(F.col(label).isin(*CLASSES))


def count_classes(rows: DataFrame, label: str) -> DataFrame:
    """Compute a single row of class counts in one pass. ``minority_size`` is 0 if a class is missing."""
    label_col = F.col(label)
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.count_if(label_col == 0).alias("n_negative"),
        F.count_if(label_col == 1).alias("n_positive"),
        F.count_if(label_col.isNull()).alias("n_unlabelled"),
    ).selectExpr(
        "*",
        "n_rows - n_negative - n_positive - n_unlabelled AS n_other",
        "least(n_negative, n_positive) AS minority_size",
        "try_divide(n_positive, n_negative + n_positive) AS positive_share",
    )


def class_sizes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(count_classes(rows, label).select("n_negative", "n_positive").first())


def limit_by_key(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the lowest keys, avoiding the single-task stage of ``orderBy().limit()``."""
    return rows.filter(bottom_n_filter(rows, [F.col(key) for key in keys], limit))


def within_class_limit(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    limit: int | None = None,
    seed: int = DEFAULT_SEED,
    sizes: tuple[int, int] | None = None,
) -> Column:
    """Return a predicate that randomly samples exactly ``limit`` rows per class, or all rows if it has fewer.

    ``limit`` defaults to the minority class size, which balances the classes. ``keys`` are integer
    columns that uniquely identify a row. Pass precomputed class ``sizes`` to skip the counting pass.
    """
    sizes = sizes or class_sizes(rows, label)
    limit = min(sizes) if limit is None else limit
    random_order = [seeded_hash(keys, "balance", seed), *map(F.col, keys)]
    is_sampled = F.lit(False)
    for class_label, size in zip(CLASSES, sizes):
        in_class = F.col(label) == class_label
        is_sampled |= (
            in_class
            if size <= limit
            else in_class & bottom_n_filter(rows.filter(in_class), random_order, limit)
        )
    return is_sampled


def within_class_share(
    rows: DataFrame, label: str, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> Column:
    """Return a Bernoulli sampling predicate that balances the classes in expectation, using one counting pass."""
    sizes = class_sizes(rows, label)
    is_sampled = F.lit(False)
    for class_label, size in zip(CLASSES, sizes):
        is_sampled |= (F.col(label) == class_label) & bernoulli_trial(
            min(sizes) / max(size, 1), keys, "balance", seed
        )
    return is_sampled


def assign_train_test_split(
    keys: Sequence[str], train_share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key to ``train`` or ``test`` without stratification. Stable when rows are added or removed."""
    return F.when(bernoulli_trial(train_share, keys, "split", seed), "train").otherwise(
        "test"
    )

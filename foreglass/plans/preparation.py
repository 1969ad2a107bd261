"""Reading, encoding, balancing, splitting and profiling labelled examples."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.randomness import DEFAULT_SEED
from foreglass.operators import sampling
from foreglass.operators.features import (
    FeatureEncoder,
    has_all_features,
    is_trainable,
    profile_features,
    rank_features,
)
from foreglass.operators.tuning import assign_balanced_split
from foreglass.runtime import create_local_df, repartition_if_small, run_in_parallel
from foreglass.sources.csv_records import split_files
from foreglass.sources.labelled import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PAIR_KEY,
    RECORD_KEY,
    parse_typed_records,
)
from foreglass.sources.named_columns import (
    find_files_missing_columns,
    select_cells_by_name,
    parse_typed_examples,
)
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table

# Maximum number of rows for a quick experiment.
ROW_LIMIT = 150_000


def scan_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the labelled CSV files with their declared schema and flag invalid records.

    Valid records are written to the typed table ``records/part=accepted``. Invalid records go to
    ``records/part=quarantine`` with their raw text.
    """
    with Store(spark, output_dir).new_version() as version:
        return _store_records(spark, data_dir, version, F.col("status") == "ok").drop(
            "text", "part"
        )


def prepare_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build train and test sets from CSV files: encode, balance, split 75/25 and assemble vectors.

    Writes ``train`` and ``test`` as features and label, and saves the ``encoder``. Returns every usable
    record with its subset; records excluded by undersampling are marked ``spare``.
    """
    with Store(spark, output_dir).new_version() as version:
        examples = store_examples(spark, data_dir, version)
        encoder, (subset, _) = run_in_parallel(
            spark,
            lambda: FeatureEncoder.fit(examples, FEATURES),
            lambda: assign_balanced_split(examples, LABEL, RECORD_KEY, seed),
        )
        prepared = encoder.encode(examples).select(
            *RECORD_KEY,
            F.col(LABEL).alias("label"),
            F.array(*FEATURES).alias("features"),
            subset.alias("subset"),
        )
        vectors = prepared.select(
            array_to_vector("features").alias("features"), "label", "subset"
        )
        splits = {
            name: vectors.filter(F.col("subset") == name).drop("subset")
            for name in ("train", "test")
        }
        run_in_parallel(
            spark,
            lambda: version.write(**splits),
            lambda: encoder.save(version.path("encoder")),
        )
    return prepared


def store_examples(spark: SparkSession, data_dir: str, version: Version) -> DataFrame:
    """Parse the labelled files once, quarantine records that are unusable for training, and return the rest."""
    records = _store_records(spark, data_dir, version, is_trainable(FEATURES, LABEL))
    return records.filter("part = 'accepted'").select(
        *RECORD_KEY, *FEATURES, F.col(LABEL).cast("int")
    )


def features_by_header_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ("longitude", "call.type", "latitude", "address"),
    label: str = "district",
    table: str = "import_files",
) -> DataFrame:
    """Build a training table from CSV files with any column layout, selecting features and label by header name.

    Text features are encoded by frequency rank over all rows. ``features`` is null if any feature value is empty.
    Writes the result as ``training``, the ``encoder``, and the typed ``examples``, which ``classifier_comparison``
    takes as its ``example_store``. See ``store_named_examples`` for the reports.
    """
    with Store(spark, output_dir).new_version() as version:
        examples = store_named_examples(
            read_table(spark, data_dir, table), features, label, version
        )
        encoder = FeatureEncoder.fit(examples, feature_columns(examples))
        encoded = encoder.encode(
            examples.withColumn("is_complete", has_all_features(encoder.features))
        )
        vector = F.when(F.col("is_complete"), F.array(*encoder.features))
        training = encoded.select(
            *RECORD_KEY, vector.alias("features"), F.col(LABEL).alias("label")
        )
        run_in_parallel(
            spark,
            lambda: version.write(training=training),
            lambda: encoder.save(version.path("encoder")),
        )
    return version.read("training")


def store_named_examples(
    files: DataFrame, features: Sequence[str], label: str, version: Version
) -> DataFrame:
    """Write and return the ``examples`` from files that contain all requested columns.

    Other files are listed in ``skipped_files``. Records with the wrong field count go to ``records/part=quarantine``.
    ``feature_kinds`` maps each feature to its column and type (numeric or text).
    """
    if not features:
        raise ValueError("Name at least one feature.")
    parsed_files = split_files(
        repartition_if_small(files.select("file_id", "body"), "file_id")
    )
    required_columns = [*features, label]
    records, _ = run_in_parallel(
        version.spark,
        lambda: version.write_screened(
            "records",
            select_cells_by_name(parsed_files, required_columns),
            ~F.col("ragged"),
        ),
        lambda: version.write(
            skipped_files=find_files_missing_columns(parsed_files, required_columns)
        ),
    )
    examples = parse_typed_examples(records.filter("part = 'accepted'"), len(features))
    feature_types = [
        (
            name,
            column,
            "text" if dict(examples.dtypes)[column] == "string" else "numeric",
        )
        for name, column in zip(features, feature_columns(examples))
    ]
    version.write(
        examples=examples,
        feature_kinds=create_local_df(
            version.spark, feature_types, "name string, column string, kind string"
        ),
    )
    return version.read("examples")


def feature_columns(examples: DataFrame) -> list[str]:
    """Return all column names except the key and label columns."""
    return [
        name for name in examples.columns if name not in (*RECORD_KEY, *PAIR_KEY, LABEL)
    ]


def read_usable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed examples that have a label of 0 or 1 and all six features."""
    return _pairs(spark, data_dir).filter(is_trainable(FEATURES, LABEL))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class and report the minority class size used for balancing."""
    return sampling.count_classes(_pairs(spark, data_dir), LABEL)


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each categorical feature by its frequency rank among labelled rows.

    The ``encoder`` is saved so that the same mapping can be applied to new data.
    """
    pairs = _pairs(spark, data_dir)
    encoder = FeatureEncoder.fit(sampling.filter_labelled(pairs, LABEL), FEATURES)
    with Store(spark, output_dir).new_version() as version:
        encoder.save(version.path("encoder"))
    return encoder.encode(pairs)


def balance_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample the majority class to exactly the minority class size, and write the ``balanced`` table."""
    pairs = sampling.filter_labelled(_pairs(spark, data_dir), LABEL)
    return _store_balanced(
        pairs,
        sampling.within_class_limit(pairs, LABEL, PAIR_KEY, seed=seed),
        output_dir,
    )


def approx_balance_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample the majority class by a fraction, which needs fewer passes, and write the ``balanced`` table."""
    pairs = sampling.filter_labelled(_pairs(spark, data_dir), LABEL)
    return _store_balanced(
        pairs, sampling.within_class_share(pairs, LABEL, PAIR_KEY, seed), output_dir
    )


def cap_rows(spark: SparkSession, data_dir: str, limit: int = ROW_LIMIT) -> DataFrame:
    """Return up to ``limit`` examples with the lowest IDs, before any cleaning, for a quick experiment."""
    return sampling.limit_by_key(_pairs(spark, data_dir), PAIR_KEY, limit)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = sampling.TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the examples into ``train`` and ``test`` tables that are reproducible across runs."""
    pairs = _pairs(spark, data_dir)
    subset = sampling.assign_train_test_split(PAIR_KEY, train_share, seed)
    Store(spark, output_dir).publish(
        train=pairs.filter(subset == "train"), test=pairs.filter(subset == "test")
    )
    return pairs.select(*PAIR_KEY, LABEL, subset.alias("subset"))


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features by class: nulls, spread and negative values (unsupported by naive Bayes)."""
    return profile_features(_pairs(spark, data_dir), NUMERIC_FEATURES, LABEL)


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by univariate class separation (AUC), as a baseline for any classifier."""
    usable_pairs = read_usable_pairs(spark, data_dir)
    return rank_features(
        FeatureEncoder.fit(usable_pairs, FEATURES).encode(usable_pairs), FEATURES, LABEL
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "residue_pairs")


def _store_records(
    spark: SparkSession, data_dir: str, version: Version, is_valid: Column
) -> DataFrame:
    records = parse_typed_records(
        repartition_if_small(read_table(spark, data_dir, "pair_files"), "file_id")
    )
    return version.write_screened(
        "records",
        records.withColumn("text", F.when(~is_valid, F.col("text"))),
        is_valid,
    )


def _store_balanced(
    pairs: DataFrame, is_sampled: Column, output_dir: str | None
) -> DataFrame:
    Store(pairs.sparkSession, output_dir).publish(balanced=pairs.filter(is_sampled))
    return pairs.select(*PAIR_KEY, LABEL, is_sampled.alias("kept"))

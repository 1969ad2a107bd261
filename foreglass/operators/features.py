"""Feature encoding, vector assembly, and univariate feature profiling and ranking."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foreglass.operators.joins import lookup_join
from foreglass.operators.metrics import count_by_score, rank_statistics
from foreglass.operators.ordering import running_sums, slice_by_quantile, slice_by_range
from foreglass.operators.sampling import CLASSES
from foreglass.runtime import materialize, create_local_df
from foreglass.sources import filesystem

_DICTIONARY_SCHEMA = "feature string, category string, code bigint"
_LOCAL_DICTIONARY_LIMIT = 10_000
_CATEGORIES_PER_FILE = 5_000_000


def has_all_features(features: Sequence[str]) -> Column:
    """Return a condition that is true when all features are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in features))


def is_trainable(features: Sequence[str], label_col: str) -> Column:
    """Return a non-null condition that is true when the label is 0 or 1 and no feature is null."""
    return has_all_features([*features, label_col]) & F.col(label_col).isin(*CLASSES)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature columns as numbers, consistently across training and inference.

    String features are indexed by descending frequency, starting at 0, with ties in code-point order. Nulls
    and unseen categories share the next unused index. ``sizes`` holds each string feature's cardinality,
    and ``offsets`` holds the values to subtract from numeric features.
    """

    features: list[str]
    dictionary: DataFrame
    sizes: dict[str, int]
    offsets: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        local_limit: int = _LOCAL_DICTIONARY_LIMIT,
    ) -> "FeatureEncoder":
        """Build the category dictionary for all string-typed features in one aggregation.

        Up to ``local_limit`` categories are ranked on the driver. Larger dictionaries use a distributed
        sort and stay distributed.
        """
        string_cols = [
            name
            for name in features
            if isinstance(df.schema[name].dataType, StringType)
        ]
        by_name = F.map_from_arrays(
            F.lit(string_cols).cast("array<string>"),
            F.array(*string_cols).cast("array<string>"),
        )
        long_df = df.select(F.explode(by_name).alias("feature", "category")).filter(
            "category IS NOT NULL"
        )
        counts = long_df.groupBy("feature", "category").agg(
            F.count("*").alias("n_rows")
        )

        sizes = dict.fromkeys(string_cols, 0)
        local_counts = counts.limit(local_limit + 1).collect()
        if len(local_counts) <= local_limit:
            entries = []
            for row in sorted(
                local_counts, key=lambda row: (-row.n_rows, row.category)
            ):
                entries.append((row.feature, row.category, sizes[row.feature]))
                sizes[row.feature] += 1
            return cls(
                list(features),
                create_local_df(df.sparkSession, entries, _DICTIONARY_SCHEMA),
                sizes,
            )

        order_by = [F.desc("n_rows"), "category"]
        sliced = slice_by_range(counts, ["feature", *order_by]).withColumn(
            "one", F.lit(1)
        )
        ranked = running_sums(sliced, ["feature"], order_by, place="one")
        dictionary = materialize(
            ranked.selectExpr("feature", "category", "place - 1 AS code"), "dictionary"
        )
        return cls(
            list(features),
            dictionary,
            sizes | dict(dictionary.groupBy("feature").count().collect()),
        )

    def shifted_to_zero(self, df: DataFrame) -> "FeatureEncoder":
        """Return an encoder that also subtracts each numeric feature's minimum in ``df``, for naive Bayes."""
        min_exprs = [
            F.min(name).cast("double").alias(name)
            for name in self.features
            if name not in self.sizes
        ]
        return (
            replace(self, offsets=df.agg(*min_exprs).first().asDict())
            if min_exprs
            else self
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace feature columns with their encoded values, keeping their names. Other columns are unchanged."""
        for name, size in self.sizes.items():
            code = F.coalesce("category_code", F.lit(size)).cast("double")
            df = self._with_code(df, name).withColumn(name, code).drop("category_code")
        return df.withColumns(
            {name: F.col(name) - offset for name, offset in self.offsets.items()}
        )

    def flag_unseen(self, df: DataFrame) -> DataFrame:
        """Add an ``unseen`` flag for rows where a non-null string feature value is not in the dictionary."""
        df = df.withColumn("unseen", F.lit(False))
        for name in self.sizes:
            has_unseen = F.expr(
                f"unseen OR (`{name}` IS NOT NULL AND category_code IS NULL)"
            )
            df = (
                self._with_code(df, name)
                .withColumn("unseen", has_unseen)
                .drop("category_code")
            )
        return df

    def assemble(self, df: DataFrame) -> DataFrame:
        """Encode the features and assemble a ``features`` vector, with string features marked as categorical."""
        encoded_df = self.encode(df)
        for name, size in self.sizes.items():
            encoded_df = encoded_df.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
        assembler = VectorAssembler(
            inputCols=self.features, outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(encoded_df)

    def save(self, path: str) -> None:
        """Save the dictionary and settings to a new directory."""
        n_files = sum(self.sizes.values()) // _CATEGORIES_PER_FILE + 1
        self.dictionary.coalesce(n_files).write.parquet(f"{path}/dictionary")
        settings = {
            "features": self.features,
            "sizes": self.sizes,
            "offsets": self.offsets,
        }
        filesystem.write_text(
            self.dictionary.sparkSession, f"{path}/settings.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""
        settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        return cls(
            dictionary=spark.read.schema(_DICTIONARY_SCHEMA).parquet(
                f"{path}/dictionary"
            ),
            **settings,
        )

    def _with_code(self, df: DataFrame, name: str) -> DataFrame:
        entries = self.dictionary.filter(F.col("feature") == name)
        return lookup_join(
            df,
            entries.selectExpr(f"category AS `{name}`", "code AS category_code"),
            [name],
            "left",
        )


def profile_features(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation for each numeric feature and label group."""
    label = F.col(label_col)
    class_group = (
        F.when(label == 0, "negative")
        .when(label == 1, "positive")
        .when(label.isNull(), "unlabelled")
    )
    long_df = df.withColumn("class_group", class_group.otherwise("other")).unpivot(
        "class_group", list(features), "feature", "val"
    )
    return long_df.groupBy("class_group", "feature").agg(
        F.count("val").alias("n_values"),
        F.expr("count_if(val IS NULL) AS n_null"),
        F.expr("count_if(val < 0) AS n_below_zero"),
        F.count_distinct("val").alias("n_distinct"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
        F.avg("val").alias("mean_val"),
        F.stddev_samp("val").alias("stddev_val"),
    )


def rank_features(
    encoded_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's exact univariate AUC and rank features by its distance from 0.5."""
    long_df = encoded_df.withColumnRenamed(label_col, "label").unpivot(
        "label", list(features), "feature", "score"
    )
    counts = materialize(count_by_score(long_df, ["feature"]), "feature-values")
    statistics = rank_statistics(
        slice_by_quantile(counts, "score", like=counts), ["feature"]
    )
    strengths = statistics.filter("auc IS NOT NULL").selectExpr(
        "feature",
        "auc",
        "double(greatest(points, full_points - points)) / double(full_points) AS strength",
    )
    ranking = strengths.agg(
        F.expr(
            "sort_array(collect_list(struct(-strength AS weakness, feature, auc))) AS ranking"
        )
    )
    return ranking.select(F.posexplode("ranking")).selectExpr(
        "col.feature", "col.auc", "-col.weakness AS strength", "pos + 1 AS place"
    )

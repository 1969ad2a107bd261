"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages except the last
preserve their input columns. Each result is materialized to shared scratch storage, so losing an executor never
recomputes an earlier stage. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.llm import bpe, language, line_dedup, near_duplicates, packing, quality
from foreglass.llm.columns import columns_except
from foreglass.llm.tables import held_out, read_corpus
from foreglass.llm.vocabulary import Vocabulary
from foreglass.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the input directory's labels.

    Null text is scored as an empty string. If there are no training labels, all documents are kept.
    """
    labels = read_corpus(spark, sf_dir, "labels").filter(~held_out())
    weights = quality.train(read_corpus(spark, sf_dir, "documents"), labels)
    if not weights.any():
        return docs
    return (
        quality.score(docs.select("text", _row_struct(docs)), weights)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the languages in the ``lang`` column.

    Score thresholds are learned from each language's training documents. If no training document has a
    language label, all documents are kept.
    """
    profiles = language.learn_profiles(docs.filter(~held_out()))
    if not profiles.languages:
        return docs
    scored_docs = language.identify_language(
        docs.select("text", _row_struct(docs)), profiles
    )
    scored_docs = materialize(scored_docs.drop("text"), "language-scores")
    training_scores = scored_docs.select("row.doc_id", "row.lang", "score").filter(
        ~held_out()
    )
    return scored_docs.filter(
        language.is_identified(language.learn_min_scores(training_scores))
    ).select("row.*")


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, update ``n_chars``, and drop documents that become blank as a result."""
    deduplicated = line_dedup.remove_duplicate_lines(
        docs.select("doc_id", "text", _row_struct(docs))
    )
    is_changed = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduplicated.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, with their IDs, into sequences of power-of-two length."""
    return packing.pack(
        bpe.encode(docs.select("doc_id", "text"), Vocabulary()),
        n_documents=docs.count(),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _row_struct(docs: DataFrame) -> Column:
    """Wrap all columns in a struct so that an operator's output columns cannot overwrite them."""
    return F.struct(*columns_except(docs)).alias("row")

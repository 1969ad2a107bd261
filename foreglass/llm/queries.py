"""Corpus jobs. Each applies one operator, with its default settings, to a full table in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.llm import (
    bpe,
    html_templates,
    language,
    line_dedup,
    line_frequency,
    near_duplicates,
    neighbours,
    packing,
    quality,
    url_filter,
)
from foreglass.llm.tables import held_out, read_corpus
from foreglass.llm.url_filter import ALLOW, BLOCK, UrlRule
from foreglass.llm.vocabulary import Vocabulary

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    vocabulary = Vocabulary(tokenizer_path)
    return bpe.round_trip(
        docs, vocabulary, bpe.compile_lexicon(docs, vocabulary)
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.ID_TYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using templates inferred per host."""
    extracted = html_templates.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles learned from the training split."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.learn_profiles(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to its similarity to URLs that match a rule."""
    classified = url_filter.filter_urls(
        read_corpus(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_block"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag those that pass the base rules and are not just boilerplate."""
    return line_frequency.apply_quality_rules(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        F.coalesce(F.length("clean_text"), F.lit(0)).cast("long").alias("clean_chars"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack them into training sequences whose lengths are powers of two."""
    docs = read_corpus(spark, data_dir, "documents")
    return packing.pack(
        bpe.encode(docs, Vocabulary(tokenizer_path)), n_documents=docs.count()
    ).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using a classifier fitted on the training split."""
    docs = read_corpus(spark, data_dir, "documents")
    weights = quality.train(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return quality.score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = line_dedup.remove_duplicate_lines(
        read_corpus(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_lines")

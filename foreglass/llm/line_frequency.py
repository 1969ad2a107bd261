"""Quality filters based on cross-document line frequency, using only built-in Spark functions.

Lines shared by many documents from the same host are removed as boilerplate, and documents with too little
remaining content are rejected. Words are delimited by ASCII whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.llm.columns import (
    bind,
    columns_except,
    document_key,
    split_lines,
    clean_utf8,
    unique_column_name,
    remove_at_positions,
)
from foreglass.llm.joins import Lookup
from foreglass.runtime import materialize, repartition_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and flagging documents as ``depleted``.

    A line is removed if it appears in more than ``max_documents`` documents from its host, or in more than
    ``max_share`` of them and at least ``min_documents``. A document is kept if at least ``min_words_left`` words
    and ``min_share_left`` of its words remain.
    """

    max_documents: int = 10
    max_share: float = 0.5
    min_documents: int = 3
    min_words_left: int = 20
    min_share_left: float = 0.2


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Run ``apply_base_rules`` and ``remove_frequent_lines``, and add ``kept`` to flag documents that pass both."""
    annotated = remove_frequent_lines(
        apply_base_rules(repartition_if_small(docs)), host_col, thresholds, counted=docs
    )
    return annotated.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def apply_base_rules(docs: DataFrame) -> DataFrame:
    """Add per-document quality metrics, overwriting columns with the same names. Null ``text`` is treated as empty.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words in a trigram that occurs more than once
    * ``base_failed``: fewer than 50 words, or more than half of them in repeated trigrams
    """
    text = clean_utf8("text")

    def compute_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            split_lines("text"), lambda line: line.rlike(_WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    metrics = F.inline(F.transform(F.array(_split_words(text)), compute_metrics))
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    other_cols = columns_except(docs, docs.select(metrics).columns)
    return docs.select(*other_cols, metrics).withColumn(
        "base_failed", (F.col("n_words") < _MIN_WORDS) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Remove boilerplate lines, adding ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``depleted``.

    Existing columns with these names are overwritten. Lines are compared by a 64-bit hash after lowercasing and
    normalising whitespace and digit sequences. Blank lines are kept, and a document with no removed lines is never
    ``depleted``. A null text stays null, and null hosts are grouped as one host. Rows with the same ``doc_id``,
    ``text`` and host count as one document and get the same result.

    ``counted`` is an optional DataFrame with the same rows and a cheaper plan, used to count line frequencies.
    """
    doc_key = F.struct(
        document_key().alias("document"), F.xxhash64(host_col).alias("host")
    )
    removals = Lookup(
        _find_lines_to_remove(
            docs if counted is None else counted, doc_key, thresholds
        ),
        "removed-lines",
    )
    key_col = unique_column_name(docs, "key")
    removal_col = unique_column_name(docs, "removal")
    joined = removals.join(
        docs.withColumn(key_col, doc_key), key_col, "left", removal=removal_col
    )
    positions = F.col(removal_col)["positions"]
    clean_text = F.array_join(remove_at_positions(split_lines("text"), positions), "\n")
    output_cols = {
        "clean_text": F.when(positions.isNull(), F.col("text")).otherwise(clean_text),
        "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        "n_removed_words": F.coalesce(F.col(removal_col)["n_words"], F.lit(0)),
        "depleted": F.coalesce(F.col(removal_col)["depleted"], F.lit(False)),
    }
    return joined.withColumns(output_cols).drop(key_col, removal_col)


def _find_lines_to_remove(
    docs: DataFrame, doc_key: Column, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return ``key, removal`` for each document that contains boilerplate. Shuffles hashes only, never text."""
    keyed_docs = docs.select(doc_key.alias("key"), "text")
    lines = materialize(
        _hash_lines(repartition_if_small(keyed_docs)).distinct(), "lines"
    )
    frequent_lines = Lookup(
        _find_frequent_lines(keyed_docs, lines, thresholds), "frequent-lines"
    )
    removed_by_doc = frequent_lines.join(
        lines, "line", "semi", spread_by="key"
    ).groupBy("key", "doc_words")
    totals = removed_by_doc.agg(
        F.collect_list("position").alias("positions"), F.sum("n_words").alias("n_words")
    )
    words_left = F.col("doc_words") - F.col("n_words")
    is_depleted = (words_left < thresholds.min_words_left) | (
        words_left < thresholds.min_share_left * F.col("doc_words")
    )
    return totals.select(
        "key",
        F.struct("positions", "n_words", is_depleted.alias("depleted")).alias(
            "removal"
        ),
    )


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return ``key, doc_words, position, n_words, line`` per non-blank line. The ``line`` hash includes the host."""

    def describe_line(line: Column, position: Column) -> Column:
        def build_struct(words: Column) -> Column:
            normalised = F.regexp_replace(
                F.lower(F.concat_ws(" ", words)), "[0-9]+", "0"
            )
            line_hash = F.xxhash64("key.host", normalised)
            return F.struct(
                position.alias("position"),
                F.size(words).alias("n_words"),
                line_hash.alias("line"),
            )

        return bind(_split_words(line), build_struct)

    doc_lines = keyed_docs.select(
        "key",
        F.explode(F.array(F.transform(split_lines("text"), describe_line))).alias(
            "lines"
        ),
    )
    doc_words = F.aggregate("lines", F.lit(0), lambda acc, line: acc + line["n_words"])
    with_word_count = doc_lines.select("key", "lines", doc_words.alias("doc_words"))
    return with_word_count.select("key", "doc_words", F.inline("lines")).filter(
        F.col("n_words") > 0
    )


def _find_frequent_lines(
    keyed_docs: DataFrame, lines: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    host_counts = Lookup(
        keyed_docs.groupBy("key.host").agg(
            F.count_distinct("key").alias("host_documents")
        ),
        "hosts",
    )
    doc_freq = F.col("n_documents")
    line_counts = lines.groupBy("key.host", "line").agg(
        F.count_distinct("key").alias("n_documents")
    )
    candidates = line_counts.filter(
        doc_freq >= min(thresholds.min_documents, thresholds.max_documents + 1)
    )
    is_frequent = (doc_freq > thresholds.max_documents) | (
        doc_freq > thresholds.max_share * F.col("host_documents")
    )
    return (
        host_counts.join(candidates, "host", spread_by="line")
        .filter(is_frequent)
        .select("line")
    )


def _split_words(text: Column) -> Column:
    """Split text into words. Splitting on one literal character is several times faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by a 64-bit hash so that duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(*(words[start + i] for i in range(_REPEAT_WINDOW)))
        return F.struct(ngram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(ngrams, i + 1)["hash"]
            )

        def word_positions(ngram: Column) -> Column:
            return F.sequence(ngram["start"], ngram["start"] + (_REPEAT_WINDOW - 1))

        return F.size(
            F.array_distinct(
                F.flatten(F.transform(F.filter(ngrams, is_repeated), word_positions))
            )
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), hash_ngram)
    )
    return F.when(F.size(words) < _REPEAT_WINDOW, 0).otherwise(
        bind(sorted_ngrams, count_covered_words)
    )

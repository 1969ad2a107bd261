"""Exact and near-duplicate line removal, using only built-in Spark functions."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.reuse import evaluate_once
from foreglass.llm.columns import (
    bind,
    document_key,
    split_lines,
    unique_column_name,
    remove_at_positions,
)
from foreglass.llm.joins import Lookup
from foreglass.llm.linking import shared_buckets, cluster_by_similarity
from foreglass.llm.scratch import materialize
from foreglass.runtime import repartition_if_small

# Shingles are sliced from fixed-width encodings to avoid scanning from the start of the line for each offset.
# UTF-16 is accurate enough for signatures; verification uses UTF-32 unless both lines are ASCII.
_CHARACTER_BYTES = 2
_CODE_POINT_BYTES = 4
_RANK_BITS = 24
# Updating an aggregate costs far more than hashing, so each input row carries a batch (run) of shingles.
# Batch sizes must be powers of two. Full searches cover too few lines to justify the codegen cost of large batches.
_LONG_RUN = 32
_SHORT_RUN = 8
# Expected number of a line's hashes below its hash ceiling, chosen so that there is almost always at least one.
_SHINGLES_PER_ZONE = 10
_HIGHEST_RANK = 2 ** (_RANK_BITS - 1) - 1
_PADDING = " \t\r"

# Returns the lines of the documents whose ``origin`` is in the given lookup table.
LineReader = Callable[[Lookup], DataFrame]


class LineSignatures(NamedTuple):
    """Materialized ``signatures`` (one ``item, bands`` row per item) and the items ``repeated`` in the input."""

    signatures: DataFrame
    repeated: DataFrame


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH for comparing lines by the Jaccard similarity of their ``shingle_chars``-character shingles.

    A line shorter than ``shingle_chars`` is a single shingle. The default banding gives over 99% recall for pairs
    exactly at the threshold, and 99.9% at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 10
    band_rows: int = 4
    seed: int = 1

    def sign(
        self, lines: DataFrame, line_reader: LineReader | None = None
    ) -> DataFrame:
        """Return a materialized ``item, bands`` signature for each distinct item in the ``item, text`` rows."""
        return self.index(lines, line_reader).signatures

    def index(
        self, lines: DataFrame, line_reader: LineReader | None = None
    ) -> LineSignatures:
        """Compute signatures for ``item, text`` rows and detect duplicate items in the same scan.

        A line's minimum hash is almost always near the bottom of the hash range, so the first pass only considers
        hashes below a ceiling. The few lines with no such hash for some permutation get a second pass over the
        full range. In both cases the result is the true minimum over all shingles.

        If ``line_reader`` is given, rows must also have an ``origin`` column, and the second pass reads only the
        origins it needs.
        """
        texts = lines.select(
            "item", "text", F.col("origin" if line_reader else "item").alias("origin")
        )
        signatures = materialize(self._bands(texts, in_full=False), "line-signatures")
        incomplete = signatures.filter("NOT is_whole")
        duplicate_items = signatures.filter("is_repeated").select("item")
        retry_items = Lookup(incomplete.select("item"), "unsigned-lines")
        if retry_items.n_rows:
            if line_reader:
                texts = line_reader(
                    Lookup(
                        incomplete.select("origin").distinct(),
                        "origins",
                        retry_items.n_rows,
                    )
                )
            if not retry_items.is_small:
                # Deduplicate first to avoid skew: a shuffle join would send all copies of a line to one task.
                texts = texts.groupBy("item", "text").agg(
                    F.min("origin").alias("origin")
                )
            recomputed = self._bands(
                retry_items.join(texts, "item", "semi"), in_full=True
            )
            signatures = signatures.unionByName(
                materialize(recomputed, "line-signatures")
            )
        return LineSignatures(
            signatures.filter("is_whole").select("item", "bands"), duplicate_items
        )

    def shingles(self, lines: DataFrame) -> DataFrame:
        """Add ``hashes`` (one per distinct shingle of ``text``) and ``mass`` (the number of hashes)."""
        return self._with_shingle_set(lines, "text", "hashes", F.lit(False)).withColumn(
            "mass", F.size("hashes")
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add the exact Jaccard ``similarity`` of ``text_a`` and ``text_b``, computed over all their shingles."""
        is_ascii = F.expr(
            "length(text_a) = octet_length(text_a) AND length(text_b) = octet_length(text_b)"
        )
        shingled = pairs.withColumn("is_ascii", evaluate_once(is_ascii))
        for side in "ab":
            shingled = self._with_shingle_set(
                shingled, f"text_{side}", f"set_{side}", F.col("is_ascii")
            )
        with_overlap = shingled.withColumn(
            "n_both", evaluate_once(F.size(F.array_intersect("set_a", "set_b")))
        )
        return with_overlap.selectExpr(
            *pairs.columns,
            "n_both / (size(set_a) + size(set_b) - n_both) AS similarity",
        )

    def _bands(self, lines: DataFrame, in_full: bool) -> DataFrame:
        """Compute LSH band hashes, returning ``item, bands, is_whole, is_repeated, origin``.

        ``is_whole`` marks complete signatures, where every permutation has a hash within the line's ceiling.
        """
        # Each permutation XORs the hash with its own mask. Each row of a band uses a different bit range.
        stride = (64 - _RANK_BITS) // max(1, self.band_rows - 1)
        rng = random.Random(self.seed)
        minhash_cols = [
            [f"rank_{band}_{row}" for row in range(self.band_rows)]
            for band in range(self.n_bands)
        ]
        minhash_aggs = [
            _truncated_minhash(
                _shingle_hash_columns(in_full),
                row * stride,
                rng.getrandbits(64) - 2**63,
            ).alias(name)
            for band_cols in minhash_cols
            for row, name in enumerate(band_cols)
        ]
        minhashes = (
            self._hashed_runs(lines, in_full)
            .groupBy("item")
            .agg(
                *minhash_aggs,
                F.expr(f"shiftright(min(ceiling), {64 - _RANK_BITS}) AS ceiling"),
                F.expr("count_if(start = 1) > 1 AS is_repeated"),
                F.min("origin").alias("origin"),
            )
        )
        bands = ", ".join(
            f"xxhash64({band}, {', '.join(band_cols)})"
            for band, band_cols in enumerate(minhash_cols)
        )
        max_minhash = f"greatest({~_HIGHEST_RANK}, {', '.join(name for band_cols in minhash_cols for name in band_cols)})"
        is_complete = (
            f"{max_minhash} < ceiling OR ceiling = {_HIGHEST_RANK} AS is_whole"
        )
        return minhashes.selectExpr(
            "item", f"array({bands}) AS bands", is_complete, "is_repeated", "origin"
        )

    def _hashed_runs(self, lines: DataFrame, in_full: bool) -> DataFrame:
        """Hash all shingles, returning one row per batch with its ``start`` and the line's ``item, origin, ceiling``.

        ``ceiling`` is the upper bound of the hash range to search. Short lines and full searches use the whole range.
        """
        shingle_bytes = self.shingle_chars * _CHARACTER_BYTES
        cutoff = f"{_SHINGLES_PER_ZONE * _CHARACTER_BYTES << _RANK_BITS} div last + {~_HIGHEST_RANK}"
        ceiling = (
            f"{_HIGHEST_RANK}L" if in_full else f"least({_HIGHEST_RANK}L, {cutoff})"
        )
        batches = (
            lines.selectExpr("item", "origin", "encode(text, 'UTF-16BE') AS characters")
            .selectExpr(
                "*", f"greatest(1, length(characters) - {shingle_bytes - 1}) AS last"
            )
            .selectExpr("*", f"shiftleft({ceiling}, {64 - _RANK_BITS}) AS ceiling")
            .selectExpr(
                "*",
                f"explode(sequence(1, last, {len(_shingle_hash_columns(in_full)) * _CHARACTER_BYTES})) AS start",
            )
        )
        # An offset shares no bits with its batch start, so bitwise OR adds them without a costly overflow check.
        hash_exprs = [
            f"xxhash64(substring(characters, least(start | {i * _CHARACTER_BYTES}, last), {shingle_bytes})) AS {name}"
            for i, name in enumerate(_shingle_hash_columns(in_full))
        ]
        return batches.selectExpr("item", "origin", "ceiling", "start", *hash_exprs)

    def _with_shingle_set(
        self, df: DataFrame, text: str, output_col: str, is_ascii: Column
    ) -> DataFrame:
        """Add the distinct shingles as 64-bit hashes, which make set operations several times faster than strings.

        Spark skips codegen for a higher-order function, its arguments and any enclosing generator. Only the hashing
        needs one, so the other steps are computed separately.
        """
        char_bytes = F.when(is_ascii, 1).otherwise(_CODE_POINT_BYTES)
        code_points = F.when(is_ascii, F.col(text).cast("binary")).otherwise(
            F.encode(text, "UTF-32")
        )
        starts = F.sequence(
            F.lit(1), F.expr("greatest(1, length(points) - width + 1)"), char_bytes
        )

        def hash_shingles(encoded_text: Column) -> Column:
            return F.transform(
                "starts",
                lambda start: F.xxhash64(
                    F.substring(encoded_text, start, F.col("width"))
                ),
            )

        encoded = df.withColumns(
            {"points": code_points, "width": char_bytes * self.shingle_chars}
        )
        with_starts = encoded.withColumn("starts", evaluate_once(starts))
        return with_starts.withColumn(
            output_col, F.array_distinct(bind(F.col("points"), hash_shingles))
        ).drop("points", "width", "starts")


def remove_duplicate_lines(
    docs: DataFrame, measure: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first of each cluster of similar lines, and add ``n_removed_lines``.

    Lines are trimmed and lowercased for comparison, and a cluster is a connected component of verified matches.
    Exact duplicates are identified by a 64-bit hash. Lines are ordered by ``doc_id`` (nulls last), then by position
    in the document. Blank lines are kept. Null text stays null, and text with every line removed becomes empty.

    All input rows are returned. Rows with the same id and text count as one document and get the same result. Other
    columns are unchanged, except that an existing ``n_removed_lines`` is overwritten.
    """
    sources = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "origin", F.xxhash64("doc_id", "text")
    )
    line_index = measure.index(
        _explode_lines(sources),
        lambda origins: _explode_lines(origins.join(sources, "origin", "semi")),
    )
    buckets = shared_buckets(line_index.signatures)
    keyed_docs = sources.select("text", evaluate_once(document_key()).alias("key"))
    positions, texts = _get_positions_and_texts(
        _explode_lines(keyed_docs), buckets.candidates, line_index.repeated
    )
    clustered = cluster_by_similarity(buckets, texts, measure).find(
        positions, "item", "root", spread_by="place"
    )

    clusters = clustered.groupBy("root").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    first_lines = Lookup(clusters.filter(F.col("n") > 1).drop("n"), "first-lines")
    duplicates = first_lines.join(clustered, "root", spread_by="place").filter(
        F.col("place") != F.col("first")
    )
    removals = Lookup(
        duplicates.groupBy("place.key").agg(
            F.collect_set("place.position").alias("positions")
        ),
        "removals",
    )

    key_col = unique_column_name(docs, "key")
    positions_col = unique_column_name(docs, "positions")
    joined = removals.join(
        docs.withColumn(key_col, document_key()),
        key_col,
        "left",
        positions=positions_col,
    )
    deduplicated_text = F.array_join(
        remove_at_positions(split_lines("text"), F.col(positions_col)), "\n"
    )
    output_cols = {
        "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_removed_lines": F.coalesce(F.array_size(positions_col), F.lit(0)).cast(
            "long"
        ),
    }
    return joined.withColumns(output_cols).drop(key_col, positions_col)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``position``, normalised ``text`` and hash (``item``).

    The hash is computed before lowercasing, so scans that need only a few texts can skip most of that work.
    Lines that differ only in case get the same signature and are matched like any other near-duplicates.
    """
    exploded = docs.select(
        "*", F.posexplode(split_lines("text")).alias("position", "line")
    )
    trimmed = (
        exploded.withColumn("text", evaluate_once(_trim_line(F.col("line"))))
        .drop("line")
        .filter(F.col("text") != "")
    )
    return trimmed.select(
        "*", evaluate_once(F.xxhash64("text")).alias("item")
    ).withColumn("text", F.lower("text"))


def _trim_line(line: Column) -> Column:
    """Trim a line only if it starts or ends with whitespace, since ``btrim`` indexes every character."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _PADDING)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_PADDING))).otherwise(line)


def _get_positions_and_texts(
    lines: DataFrame, candidates: Lookup, duplicate_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized position (``place``) of every potential duplicate line, and the candidates' texts.

    When possible without a shuffle, all other lines are filtered out and the texts are read in the same scan.
    """
    line_position = F.struct(
        F.isnull("key.doc_id").alias("has_no_id"), "key", "position"
    ).alias("place")
    flags = candidates.rows.selectExpr("item", "true AS is_candidate").union(
        duplicate_items.selectExpr("item", "false")
    )
    flags = flags.groupBy("item").agg(F.max("is_candidate").alias("is_candidate"))
    if not (
        candidates.is_small and (flag_lookup := Lookup(flags, "copied-lines")).is_small
    ):
        return materialize(
            lines.select("item", line_position), "line-places"
        ), lines.select("item", "text")
    flagged = flag_lookup.join(lines, "item")
    materialized = materialize(
        flagged.select(
            "item", line_position, F.expr("if(is_candidate, text, NULL) AS text")
        ),
        "line-places",
    )
    return materialized.drop("text"), materialized.drop("place").filter(
        "text IS NOT NULL"
    )


def _shingle_hash_columns(in_full: bool) -> list[str]:
    """Return the hash column names for one batch of shingles."""
    return [f"hash_{i}" for i in range(_SHORT_RUN if in_full else _LONG_RUN)]


def _truncated_minhash(hash_cols: list[str], shift: int, mask: int) -> Column:
    """Return a line's minimum permuted hash, capped at its ceiling and truncated to its leading bits.

    Truncation reduces shuffle size. Few hashes fall below the ceiling, so starting from it makes nearly every
    comparison a predictable branch for the CPU.
    """
    permuted = ", ".join(f"shiftleft({name}, {shift}) ^ {mask}L" for name in hash_cols)
    return F.expr(f"min(shiftright(least(ceiling, {permuted}), {64 - _RANK_BITS}))")

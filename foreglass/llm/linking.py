"""Cluster similar texts from MinHash LSH signatures without enumerating all pairs in a bucket.

The clusters are exactly the connected components of the graph with an edge between two texts if they share a bucket
and their exact similarity meets the threshold. They are computed in two steps:

1. Each bucket member is verified against the bucket's representative (``hub``). This resolves a group of duplicates
   of any size with about one comparison per member.
2. Members outside the representative's cluster could still match any other member. They are joined to the rest of
   their bucket in tiles of bounded size, where a bit sketch prunes pairs that cannot meet the threshold, and the
   remaining pairs are verified.
"""

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreglass.llm.joins import Lookup
from foreglass.llm.union_find import Forest, distinct_pairs
from foreglass.runtime import repartition_for_compute

TILE_ROWS = 256
_TILE = ["bucket", "size_tile", "n_outside_tile"]
_SKETCH_WORDS = 32
_SKETCH = [f"word_{i}" for i in range(_SKETCH_WORDS)]
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12


class SimilarityMeasure(Protocol):
    """Jaccard similarity, or probability Jaccard similarity with weights of at least 1."""

    threshold: float

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Add ``hashes``, the distinct shingle hashes of ``text``, and ``mass``, the sum of their weights."""

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add the exact ``similarity`` of ``text_a`` and ``text_b``."""


class SharedBuckets(NamedTuple):
    """The ``members`` of all LSH buckets with more than one item, and their distinct items (``candidates``)."""

    members: Lookup
    candidates: Lookup


def shared_buckets(signatures: DataFrame) -> SharedBuckets:
    """Find the LSH buckets shared by multiple items, given one ``item, bands`` row per item.

    Each member row has its ``bucket``, that bucket's ``size``, all of the item's shared ``buckets``, and ``reach``,
    the sum of their sizes, which is largest for the original in a group of near duplicates.
    """
    banded = signatures.select("item", F.explode("bands").alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = Lookup(bucket_sizes.filter(F.col("size") > 1), "shared-buckets").join(
        banded, "bucket", spread_by="item"
    )
    item_window = Window.partitionBy("item")
    item_stats = {
        "buckets": F.collect_list("bucket").over(item_window),
        "reach": F.sum("size").over(item_window),
    }
    members = Lookup(shared.withColumns(item_stats), "members")
    return SharedBuckets(
        members,
        Lookup(members.rows.select("item").distinct(), "candidates", members.n_rows),
    )


def cluster_by_similarity(
    buckets: SharedBuckets, texts: DataFrame, measure: SimilarityMeasure
) -> Forest:
    """Cluster the candidates. ``texts`` must contain at least one ``item, text`` row for each of them."""
    members, candidates = buckets
    if not members.n_rows:
        return Forest()
    # The first operation sees every duplicate of a text, so to avoid skew it must not be a shuffle join.
    candidate_texts = candidates.join(
        texts if candidates.is_small else texts.distinct(), "item", "semi"
    )
    text_lookup = Lookup(
        candidate_texts.distinct(), "candidate-texts", members.n_rows, is_bulky=True
    )

    # Most buckets have two members. Pairing those directly keeps them out of the table of representatives.
    direct_pairs = (
        members.rows.filter("size = 2")
        .groupBy("bucket")
        .agg(F.min("item").alias("item"), F.max("item").alias("hub"))
    )
    large_buckets = members.rows.filter("size > 2")
    representatives = large_buckets.groupBy("bucket").agg(
        F.expr("min_by(item, struct(-reach, item)) AS hub")
    )
    representative_pairs = (
        Lookup(representatives, "hubs", members.n_rows)
        .join(large_buckets, "bucket", spread_by="item")
        .filter("item <> hub")
    )
    candidate_pairs = direct_pairs.unionByName(
        representative_pairs.select(*direct_pairs.columns)
    )
    pairs = Lookup(
        distinct_pairs(candidate_pairs, "item", "hub"), "pairs", members.n_rows
    )
    forest = Forest().union(_verify_pairs(pairs, text_lookup, measure), pairs.at_most)

    clustered = forest.find(
        forest.find(representative_pairs, "item", "root"),
        "hub",
        "home",
        spread_by="item",
    )
    clustered = clustered.withColumn("outside", F.expr("root <> home")).drop(
        "reach", "hub", "home"
    )
    return _link_unmatched_members(
        Lookup(clustered, "placed", members.n_rows), forest, text_lookup, measure
    )


def _verify_pairs(
    pairs: Lookup, text_lookup: Lookup, measure: SimilarityMeasure
) -> DataFrame:
    with_text_a = text_lookup.join(
        repartition_for_compute(pairs.rows, "a", "b"),
        "a",
        spread_by="b",
        like=pairs.rows,
        text="text_a",
    )
    scored = measure.compare(
        text_lookup.join(
            with_text_a, "b", spread_by="a", like=pairs.rows, text="text_b"
        )
    )
    return scored.filter(F.col("similarity") >= measure.threshold - _TOLERANCE).select(
        "a", "b"
    )


def _link_unmatched_members(
    clustered: Lookup, forest: Forest, text_lookup: Lookup, measure: SimilarityMeasure
) -> Forest:
    unmatched_counts = (
        clustered.rows.filter("outside")
        .groupBy("bucket")
        .agg(F.count("*").alias("n_outside"))
    )
    unresolved_buckets = Lookup(
        unmatched_counts, "unsettled-buckets", clustered.at_most
    )
    if not unresolved_buckets.n_rows:
        return forest

    members = unresolved_buckets.join(clustered.rows, "bucket", spread_by="item")
    texts = text_lookup.join(
        repartition_for_compute(members.select("item"), "item").distinct(), "item"
    )
    sketches = Lookup(
        _build_sketches(measure.shingles(texts)),
        "sketches",
        clustered.at_most,
        is_bulky=True,
    )
    # Sketch words are never null. fillna marks them non-nullable, so the sketch comparison can skip null checks.
    with_sketches = sketches.join(members, "item").fillna(0, _SKETCH)
    left = _assign_tiles(
        with_sketches.filter("outside"), own="n_outside", other="size"
    ).alias("x")
    right = _assign_tiles(with_sketches, own="size", other="n_outside").alias("y")
    needs_comparison = F.expr("x.root <> y.root AND (NOT y.outside OR x.item < y.item)")
    is_first_shared_bucket = F.expr(
        "bucket = array_min(array_intersect(x.buckets, y.buckets))"
    )
    candidate_pairs = left.join(right, _TILE).filter(
        needs_comparison
        & _may_reach_threshold(measure.threshold)
        & is_first_shared_bucket
    )
    pairs = Lookup(distinct_pairs(candidate_pairs, "x.item", "y.item"), "pairs")
    if not pairs.n_rows:
        return forest
    # Materialize the edges, because finding their roots in a large forest reads them more than once.
    edges = Lookup(_verify_pairs(pairs, text_lookup, measure), "links", pairs.n_rows)
    return forest.union(edges.rows, edges.at_most)


def _assign_tiles(members: DataFrame, own: str, other: str) -> DataFrame:
    """Hash-partition one side of the join into blocks and replicate each row for every block of the other side.

    ``own`` and ``other`` name the columns that hold each side's row count per bucket.
    """
    n_own_blocks, n_other_blocks = (
        F.ceil(F.col(count_col) / TILE_ROWS) for count_col in (own, other)
    )
    tiled = members.select(
        "*",
        F.pmod(F.xxhash64("item"), n_own_blocks).alias(f"{own}_tile"),
        F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(f"{other}_tile"),
    )
    return repartition_for_compute(tiled, *_TILE)


def _build_sketches(shingled: DataFrame) -> DataFrame:
    """Build a bit sketch for each item.

    Each shingle flips one bit, so the Hamming distance of two sketches is at most the number of differing shingles.
    """
    with_stats = shingled.selectExpr(
        "item", "size(hashes) AS n", "mass - size(hashes) AS extra_mass", "hashes"
    )
    bit_flips = with_stats.selectExpr(
        "item", "n", "extra_mass", "explode_outer(hashes) AS hash"
    ).selectExpr(
        "*",
        f"pmod(shiftright(hash, 6), {_SKETCH_WORDS}) AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    sketch_words = [
        F.expr(f"bit_xor(if(word = {i}, bit, 0L)) AS word_{i}")
        for i in range(_SKETCH_WORDS)
    ]
    return bit_flips.groupBy("item", "n", "extra_mass").agg(*sketch_words)


def _may_reach_threshold(threshold: float) -> Column:
    """Return a predicate that is false only if the similarity of ``x`` and ``y`` is below the threshold.

    With d shingles in only one of the texts, i in both, and at most e of weight beyond 1 per shingle in either,
    1 / similarity is at least 1 + d / (i + e), where i = (x.n + y.n - d) / 2.
    """
    distance_ratio = (1 - threshold) / (1 + threshold)
    max_distance = f"{distance_ratio}D * (x.n + y.n + 2 * greatest(x.extra_mass, y.extra_mass)) + 0.01D"
    # Summing as doubles is still exact here and avoids a costly overflow check on every integer addition.
    hamming_distance = " + ".join(
        f"double(bit_count(x.{word} ^ y.{word}))" for word in _SKETCH
    )
    return F.expr(
        f"abs(x.n - y.n) <= {max_distance} AND {hamming_distance} <= {max_distance}"
    )

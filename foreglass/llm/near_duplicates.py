"""Cluster exact and near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts are detected by a 64-bit hash and bucketed only once. A cluster is a connected component of verified
pairs, represented by its smallest ``doc_id`` (nulls last). Null texts and texts with no words do not match other
documents. Rows with the same id and text always belong to the same cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.columns import (
    columns_except,
    document_key,
    clean_utf8,
    unique_column_name,
)
from foreglass.llm.joins import Lookup
from foreglass.llm.linking import shared_buckets, cluster_by_similarity
from foreglass.llm.probminhash import ProbMinHash
from foreglass.runtime import materialize, repartition_if_small


def cluster_near_duplicates(
    docs: DataFrame, minhash: ProbMinHash = ProbMinHash()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for every row. ``class_id`` is the representative's ``doc_id``."""
    return _assign_clusters(docs, minhash).select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: ProbMinHash = ProbMinHash()
) -> DataFrame:
    """Keep exactly one representative row per cluster, preserving all columns."""
    duplicates = _assign_clusters(docs, minhash).filter(F.col("class_size") > 1)
    key_counts = duplicates.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = Lookup(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        "copies",
    )

    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    flagged = duplicate_keys.join(
        docs.withColumn(key_col, document_key()), key_col, "left", stays=keep_col
    )
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not duplicate_keys.rows.filter("stays").isEmpty():
        deduplicated = deduplicated.unionAll(
            flagged.filter(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.select(*columns_except(docs))


def _assign_clusters(docs: DataFrame, minhash: ProbMinHash) -> DataFrame:
    """Return each row's ``key``, its cluster representative's key (``first``) and the ``class_size``."""
    keyed = docs.select(document_key().alias("key"), clean_utf8("text").alias("text"))
    keyed = keyed.withColumn("item", F.col("key.text_hash"))
    signatures = materialize(
        minhash.sign(repartition_if_small(keyed)).drop("text"), "signatures"
    )
    buckets = shared_buckets(signatures.select("item", "bands").distinct())
    forest = cluster_by_similarity(buckets, keyed.select("item", "text"), minhash)

    item = F.when(F.size("bands") > 0, F.col("item")).otherwise(F.xxhash64("key"))
    assigned = forest.find(
        signatures.select("key", item.alias("item")), "item", "root", spread_by="key"
    )
    representative = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    clusters = assigned.groupBy("root").agg(
        representative.alias("first"), F.count("*").alias("class_size")
    )
    joined = Lookup(clusters.filter(F.col("class_size") > 1), "classes").join(
        assigned, "root", "left", spread_by="key"
    )
    return joined.selectExpr(
        "key", "coalesce(first, key) AS first", "coalesce(class_size, 1L) AS class_size"
    )

"""Tests for the data that linking must not broadcast. All texts are synthetic."""

from pyspark.sql import functions as F

from foreglass.llm import joins, linking
from foreglass.llm.joins import Lookup
from foreglass.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import rows, settings


def test_candidate_texts_and_hubs_of_two_item_buckets_are_not_broadcast(
    spark, monkeypatch
):
    lookups = {}

    def capture_lookup(df, purpose, *args, **kwargs):
        lookups[purpose] = Lookup(df, purpose, *args, **kwargs)
        return lookups[purpose]

    monkeypatch.setattr(linking, "Lookup", capture_lookup)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    line = generate_text(1, 300)
    result = remove_duplicate_lines(
        documents(spark, [(1, line), (2, replace_random_words(line, 1, 1))])
    )
    assert rows(result, "doc_id", "text") == [(1, line), (2, "")]
    assert lookups["pairs"].is_small and not lookups["candidate-texts"].is_small
    assert lookups["hubs"].n_rows == 0


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    lookup = Lookup(
        spark.range(2).selectExpr("id AS item", "repeat('a', 500) AS text"),
        "texts",
        is_bulky=True,
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup.join(
            spark.range(20_000).selectExpr("id", "id div 20000 AS item"),
            "item",
            spread_by="id",
        )
        partition_sizes = [
            n
            for _, n in rows(
                joined_df.withColumn("task", F.spark_partition_id())
                .groupBy("task")
                .count()
            )
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000

"""Bulk import of CSV files into named document collections.

Each run writes the ``documents`` of the files that it loads and a new ``catalog``, with one row for
every file currently in a collection. Documents are visible only while the catalog lists their
file, so replacing a collection is atomic and does not rewrite other collections.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators.csv_documents import (
    DOCUMENT_SCHEMA,
    count_documents,
    document_fields,
    document_json,
    infer_field_types,
    to_documents,
)
from foreglass.runtime import repartition_if_small, run_in_parallel
from foreglass.sources.csv_records import parse_csv_records
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table

_CATALOG_SCHEMA = "collection_name string, file_id bigint, loaded_in int, fields array<string>, n_documents bigint"


def load_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally append new files to their collections, one document per record.

    Field names come from each file's own header. Returns every stored field; records with the wrong
    field count are written to ``quarantined_records``.
    """
    return document_fields(_append_new_files(Store(spark, output_dir), data_dir))


def collections_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append files as ``load_collections`` does, and return each document as JSON for a document database."""
    documents = _append_new_files(Store(spark, output_dir), data_dir)
    return documents.withColumn("document", document_json())


def reload_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each collection with its latest file that contains at least one document.

    Files without documents are rejected and written to ``quarantined_files``, so an empty delivery cannot
    wipe a collection. A file never replaces a newer one stored by an earlier run. Superseded input files
    are counted but not loaded. Returns a summary of each collection after the reload.
    """
    store = Store(spark, output_dir)
    files = read_table(spark, data_dir, "import_files")
    with store.new_version("replace") as version:
        version.write(files=count_documents(repartition_if_small(files, "file_id")))
        incoming_counts = version.read("files")
        catalog = _read_catalog(store)
        candidates = incoming_counts.selectExpr("*", "true AS is_offered").unionByName(
            catalog, allowMissingColumns=True
        )
        latest_files = (
            candidates.filter("n_documents > 0")
            .groupBy("collection_name")
            .agg(
                F.max("file_id").alias("file_id"),
                F.expr("max(file_id) FILTER (WHERE is_offered) AS offered"),
            )
        )
        replacements = latest_files.filter("offered = file_id")
        unchanged_catalog = catalog.join(replacements, "collection_name", "left_anti")
        rejected_files = files.join(
            incoming_counts.filter("n_documents = 0"), "file_id", "left_semi"
        )
        run_in_parallel(
            spark,
            lambda: _import_files(
                files.join(replacements, "file_id", "left_semi"),
                unchanged_catalog,
                version,
            ),
            lambda: version.write(quarantined_files=rejected_files),
        )
    return _summarize_reload(incoming_counts, version.read("catalog"))


def _summarize_reload(incoming_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    stored_counts = catalog.filter("n_documents > 0").withColumnRenamed(
        "n_documents", "n_held"
    )
    return (
        incoming_counts.drop("fields")
        .join(stored_counts, ["collection_name", "file_id"], "full")
        .groupBy("collection_name")
        .agg(
            F.expr("max(file_id) FILTER (WHERE n_held > 0) AS file_id"),
            F.expr("max_by(fields, file_id) FILTER (WHERE n_held > 0) AS fields"),
            F.expr("zeroifnull(sum(n_held)) AS n_documents"),
            F.expr("sum(nvl2(n_held, 0L, n_documents)) AS n_replaced"),
            F.expr("count_if(n_documents = 0) AS n_refused"),
        )
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each collection's field names and types from a full scan of its files."""
    return infer_field_types(
        repartition_if_small(read_table(spark, data_dir, "import_files"), "file_id")
    )


def read_documents(store: Store) -> DataFrame:
    """Read the current documents of all collections."""
    documents = store.read_appended("documents", f"{DOCUMENT_SCHEMA}, loaded_in int")
    if store.latest("replace"):
        documents = documents.join(
            _read_catalog(store), ["file_id", "loaded_in"], "left_semi"
        )
    return documents.select("collection_name", "file_id", "record_no", "document")


def _append_new_files(store: Store, data_dir: str) -> DataFrame:
    catalog = _read_catalog(store)
    new_files = read_table(store.spark, data_dir, "import_files").join(
        catalog, "file_id", "left_anti"
    )
    with store.new_version("append") as version:
        _import_files(new_files, catalog, version)
    return read_documents(store)


def _read_catalog(store: Store) -> DataFrame:
    return store.read_latest("catalog", _CATALOG_SCHEMA)


def _import_files(files: DataFrame, catalog: DataFrame, version: Version) -> None:
    """Write the files' documents and an updated catalog that includes those files."""
    loaded_in = F.lit(version.number).alias("loaded_in")
    records = parse_csv_records(repartition_if_small(files, "file_id"))
    version.write(
        documents=to_documents(records).select("*", loaded_in),
        quarantined_records=records.filter("ragged").select(
            "collection_name", "file_id", "record_no", "text"
        ),
    )
    document_counts = (
        version.read("documents")
        .groupBy("file_id", F.col("document.field").alias("fields"))
        .count()
    )
    new_entries = files.select("collection_name", "file_id", loaded_in).join(
        document_counts, "file_id", "left"
    )
    version.write(
        catalog=catalog.unionByName(
            new_entries.withColumn("n_documents", F.zeroifnull("count")).drop("count")
        )
    )

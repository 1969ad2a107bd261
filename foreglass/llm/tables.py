"""Corpus tables, stored as ``<name>.parquet`` in the input directory, and the held-out test split.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality (1 high, 0 low), for a subset of the documents
* ``pages``: page_id, url, html
* ``embeddings``: vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% test split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)

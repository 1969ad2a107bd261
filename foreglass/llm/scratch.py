"""Scratch storage for the corpus operators' intermediate tables, which consist mostly of hashes."""

from pyspark.sql import DataFrame

from foreglass.runtime import new_scratch_path

# Parquet tries dictionary encoding on every column. Hashes never benefit, so a small limit forces an early fallback.
_DICTIONARY_BYTES = 16 << 10


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing a high-cardinality table to shared scratch storage, which survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

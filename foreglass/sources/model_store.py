"""Read the model store, which holds one Parquet row per series with all the state needed to forecast."""

from pyspark.sql import DataFrame, SparkSession

from foreglass.sources.store import Store
from foreglass.sources.tables import TABLES, read_table

# For a retrained model, ``replaces`` holds the ID of the model it supersedes.
MODEL_SCHEMA = TABLES["arima_models"].schema + ", replaces bigint"


def load_models(store: Store, extra_columns: str | None = None) -> DataFrame:
    """Read the latest version's ``models`` table with the declared schema; empty if nothing is published."""
    schema = f"{MODEL_SCHEMA}, {extra_columns}" if extra_columns else MODEL_SCHEMA
    return store.read_latest("models", schema)


def read_models(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Read trained models from ``model_store`` if given, or cached models from the ``arima_models`` input table."""
    if model_store is None:
        return read_table(spark, data_dir, "arima_models").selectExpr(
            "*", "bigint(NULL) AS replaces"
        )
    return spark.read.schema(MODEL_SCHEMA).parquet(
        Store(spark, model_store).current().path("models")
    )

"""Read labelled examples from CSV files of any width and column order, selecting columns by header name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.functions.numbers import parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.sources.csv_records import explode_records
from foreglass.sources.labelled import LABEL, RECORD_KEY


def find_files_missing_columns(
    split_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return ``file_id, missing`` for each file in ``split_files`` output whose header lacks a required column."""
    missing_cols = F.array_except(
        F.lit(list(required_cols)), F.coalesce("header", F.array())
    )
    return split_df.select("file_id", missing_cols.alias("missing")).filter(
        "size(missing) > 0"
    )


def select_cells_by_name(
    split_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record, with the selected cells in ``picked``, or the raw ``text`` if it is ragged.

    Files missing a required column are skipped. Names must match exactly, and duplicate header names resolve
    to the first occurrence. Empty cells become null.
    """
    col_indices = evaluate_once(
        F.array(
            *(
                F.array_position("header", name).cast("int") - 1
                for name in required_cols
            )
        )
    )
    records = explode_records(
        split_df.select("*", col_indices.alias("places")).filter(
            "array_min(places) >= 0"
        )
    )
    return records.selectExpr(
        *RECORD_KEY,
        "ragged",
        "if(ragged, NULL, transform(places, place -> nullif(get(cells, place), ''))) AS picked",
        "if(ragged, text, NULL) AS text",
    )


def parse_typed_examples(records: DataFrame, n_features: int) -> DataFrame:
    """Expand the ``picked`` array (label last) into ``feature_1``, ``feature_2``, ... and the class label.

    A feature is inferred as numeric if all its non-empty values parse as numbers; otherwise it stays a string.
    Labels other than 0 or 1 become null.
    """
    *cells, label = (F.col("picked")[i] for i in range(n_features + 1))
    has_text = records.agg(
        *(F.bool_or(cell.isNotNull() & parse_number(cell).isNull()) for cell in cells)
    ).first()
    features = [
        cell if is_text else parse_number(cell)
        for cell, is_text in zip(cells, has_text)
    ]
    return records.select(
        *RECORD_KEY,
        *(feature.alias(f"feature_{i}") for i, feature in enumerate(features, start=1)),
        F.when(parse_number(label) == 0, 0)
        .when(parse_number(label) == 1, 1)
        .alias(LABEL),
    )

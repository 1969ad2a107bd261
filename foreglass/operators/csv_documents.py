"""Convert CSV files with arbitrary headers to documents and infer their field types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import MINUTE_FORMAT, SECOND_FORMAT, parse_time
from foreglass.functions.numbers import parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.sources.csv_records import explode_records, split_files

# Fields are an array rather than a map because headers can contain duplicate names and their order matters.
DOCUMENT_SCHEMA = """collection_name string, file_id bigint, record_no bigint,
    document array<struct<field: string, text_value: string, number_value: double>>"""

# One bit per type that can be inferred, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8, "timestamp": 16}


def to_documents(records: DataFrame) -> DataFrame:
    """Convert each non-ragged record to a document. Numbers also keep their raw text, so "007" is preserved."""
    fields = F.zip_with(
        "header",
        "cells",
        lambda name, cell: F.struct(
            name.alias("field"),
            cell.alias("text_value"),
            parse_number(cell).alias("number_value"),
        ),
    )
    valid_records = records.filter("NOT ragged")
    return valid_records.select(
        "collection_name", "file_id", "record_no", fields.alias("document")
    )


def document_fields(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per field, with a 1-based ``field_no``."""
    keys = ["collection_name", "file_id", "record_no"]
    return documents.select(*keys, F.posexplode("document")).selectExpr(
        *keys, "pos + 1 AS field_no", "col.*"
    )


def document_json() -> Column:
    """Serialise a document to a JSON object, preserving field order and writing numbers as JSON numbers.

    Integers keep full precision. A duplicate header name appears once, with an array of its values.
    """

    def to_json_scalar(value: Column) -> Column:
        return F.btrim(F.to_json(F.array(value)), F.lit("[]"))

    def format_value(field: Column) -> Column:
        integer_text = F.regexp_replace(
            F.trim(field.text_value), r"\A(?:\+|(-))?0*(?=[0-9])", "$1"
        )
        return (
            F.when(field.text_value.rlike(r"\A *+[+-]?+[0-9]++ *+\z"), integer_text)
            .when(field.number_value.isNotNull(), to_json_scalar(field.number_value))
            .otherwise(to_json_scalar(field.text_value))
        )

    def format_field(name: Column) -> Column:
        values = F.transform(
            F.filter("document", lambda field: field.field == name), format_value
        )
        template = F.when(F.size(values) > 1, "%s:[%s]").otherwise("%s:%s")
        return F.printf(template, to_json_scalar(name), F.array_join(values, ","))

    return F.format_string(
        "{%s}",
        F.array_join(
            F.transform(F.array_distinct("document.field"), format_field), ","
        ),
    )


def count_documents(files: DataFrame) -> DataFrame:
    """Return one row per file, with its header as ``fields`` and its document count."""
    records = explode_records(split_files(files), keep_empty_files=True)
    return records.groupBy(
        "collection_name", "file_id", F.col("header").alias("fields")
    ).agg(F.expr("count_if(NOT ragged) AS n_documents"))


def infer_field_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each field, per collection.

    Each cell maps to a bitmask of compatible types. Bitwise AND is order-independent, so
    inference is a single partial aggregation over all cells, with no sampling.
    """
    # Count each file's header fields once, on its first record, even if that record is ragged or missing.
    records = explode_records(split_files(files), keep_empty_files=True).selectExpr(
        "collection_name",
        "header",
        "if(NOT ragged, cells, array()) AS cells",
        """if(coalesce(record_no, 1) = 1,
              transform(header, (name, i) -> array_position(header, name) = i + 1), array()) AS opens_file""",
    )
    cells = records.selectExpr(
        "collection_name", "inline(arrays_zip(header, cells, opens_file))"
    ).selectExpr(
        "collection_name", "header AS field", "trim(cells) AS cell", "opens_file"
    )

    cell, bits = F.col("cell"), _TYPE_BITS
    is_integer = cell.rlike(r"\A[+-]?[0-9]++\z")
    type_mask = (
        F.when(cell.isNull() | (cell == ""), None)
        .when(
            is_integer & cell.try_cast("int").isNotNull(),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(
            is_integer & cell.try_cast("bigint").isNotNull(),
            bits["bigint"] | bits["double"],
        )
        .when(parse_number(cell).isNotNull(), bits["double"])
        .when(cell.rlike(r"\A(?i:true|false)\z"), bits["boolean"])
        .when(
            parse_time(cell, MINUTE_FORMAT, SECOND_FORMAT).isNotNull(),
            bits["timestamp"],
        )
        .otherwise(0)
    )
    when_clauses = " ".join(
        f"WHEN bit_and(fits) & {value} > 0 THEN '{name}'"
        for name, value in bits.items()
    )
    return (
        cells.select("*", evaluate_once(type_mask).alias("fits"))
        .groupBy("collection_name", "field")
        .agg(
            F.count_if("opens_file").alias("n_files"),
            F.count("cell").alias("n_cells"),
            F.count_if(cell == "").alias("n_empty"),
            F.expr(f"CASE {when_clauses} ELSE 'string' END AS inferred_type"),
        )
    )

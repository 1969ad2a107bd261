"""Read labelled examples for protein residue contact prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.numbers import finite_or_null, parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.sources.csv_records import parse_csv_records
from foreglass.sources.text_files import scan_csv

# The columns of a labelled CSV file, in order: six features, then the class label.
LABELLED_SCHEMA = {
    "pssm_r1_m1_r": "double",
    "pssm_central_0_q": "double",
    "pssm_r2_m1_c": "double",
    "pssm_r2_m2_r": "double",
    "predsa_r1_m2": "string",
    "pssm_r2_1_e": "double",
    "class_label": "double",
}
*FEATURES, LABEL = LABELLED_SCHEMA
NUMERIC_FEATURES = [name for name in FEATURES if LABELLED_SCHEMA[name] == "double"]
RECORD_KEY = ["file_id", "record_no"]
PAIR_KEY = ["pair_id"]


def scan_labelled_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled files of any size with Spark's built-in, splittable CSV reader.

    Records that do not match the schema keep their raw text in ``malformed``. Unlike ``parse_typed_records``,
    this assigns no record numbers and uses Spark's numeric parsing, with non-finite values set to null.
    """
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (LABELLED_SCHEMA | {"malformed": "string"}).items()
    )
    records = scan_csv(spark, folder, schema, columnNameOfCorruptRecord="malformed")
    return records.withColumns(
        {name: finite_or_null(F.col(name)) for name in [*NUMERIC_FEATURES, LABEL]}
    )


def parse_typed_records(
    files: DataFrame, schema: dict[str, str] = LABELLED_SCHEMA
) -> DataFrame:
    """Parse records by position using a schema of double and string columns, ignoring the header.

    ``status`` is ``ragged`` if the cell count is wrong (all values are then null), ``bad_value``
    if a double column contains a non-numeric value, and ``ok`` otherwise. Empty cells and
    invalid values become null. ``text`` holds the raw record.
    """
    numeric_indices = [
        i for i, dtype in enumerate(schema.values()) if dtype == "double"
    ]
    numbers = evaluate_once(
        F.array(*(parse_number(F.get("cells", i)) for i in numeric_indices))
    )
    cell_count_matches = f"size(cells) = {len(schema)}"
    has_bad_value = " OR ".join(
        f"(cells[{i}] <> '' AND numbers[{n}] IS NULL)"
        for n, i in enumerate(numeric_indices)
    )
    value_exprs = [
        (
            f"numbers[{numeric_indices.index(i)}]"
            if i in numeric_indices
            else f"nullif(get(cells, {i}), '')"
        )
        for i in range(len(schema))
    ]
    return (
        parse_csv_records(files)
        .select("*", numbers.alias("numbers"))
        .selectExpr(
            *RECORD_KEY,
            f"CASE WHEN NOT {cell_count_matches} THEN 'ragged' WHEN {has_bad_value} THEN 'bad_value' ELSE 'ok' END AS status",
            *(
                f"if({cell_count_matches}, {expr}, NULL) AS `{name}`"
                for name, expr in zip(schema, value_exprs)
            ),
            "text",
        )
    )

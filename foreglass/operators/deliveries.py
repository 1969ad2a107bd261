"""Compare delivered sheets and validate ZIP archive deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.functions.csv_text import drop_first, csv_cells
from foreglass.functions.numbers import parse_number
from foreglass.functions.reuse import evaluate_once
from foreglass.operators.observations import (
    PAIRED_MEASURES,
    is_paired_measure,
    latest_value_per_measure,
)
from foreglass.operators.ordering import preceding_max, slice_by_quantile
from foreglass.runtime import materialize, repartition_if_small, task_count
from foreglass.sources.archives import explode_sheets
from foreglass.sources.csv_records import explode_records, split_files
from foreglass.sources.sheets import (
    has_valid_record,
    sheet_cells,
    parse_sheet_records,
    with_observed_at,
)

# A cell takes a few bytes in the raw sheet but well over a hundred during comparison.
_SHEET_BYTES_PER_TASK = 4 << 20


def diff_consecutive_deliveries(files: DataFrame) -> DataFrame:
    """Return the cells each sheet adds, changes or withdraws relative to its feed's previous valid sheet.

    Each sheet is replicated to its two comparisons before parsing, so the shuffle moves whole files rather than
    cells. Larger inputs increase the task count rather than the task size.
    """
    valid_sheets = split_files(
        files.withColumn("n_bytes", F.octet_length("body"))
    ).filter(has_valid_record())
    valid_sheets = materialize(
        valid_sheets.select("feed_id", "measure", "file_id", "n_bytes"), "usable-sheets"
    )
    (n_bytes,) = valid_sheets.selectExpr("zeroifnull(sum(n_bytes))").first()
    sliced = slice_by_quantile(valid_sheets, "file_id", like=valid_sheets)
    pairs = preceding_max(
        sliced, ["feed_id", "measure"], ["file_id"], older="file_id"
    ).filter("older IS NOT NULL")
    comparisons = pairs.selectExpr("file_id AS newer", "older")
    comparisons = comparisons.withColumn(
        "file_id", F.explode(F.array("newer", "older"))
    )

    n_tasks = task_count(files.sparkSession, 2 * n_bytes, _SHEET_BYTES_PER_TASK)
    sheets = files.join(comparisons, "file_id").repartition(n_tasks, "newer")
    cells = sheet_cells(parse_sheet_records(sheets)).selectExpr(
        "*", "shiftleft(record_no, 32) + column_no AS place"
    )
    compared_cells = cells.groupBy(
        "newer", "older", "measure", "city", "observed_at"
    ).agg(
        F.expr("bool_or(file_id = older) AS in_older"),
        F.expr("bool_or(file_id = newer) AS in_newer"),
        F.expr("max_by(val, if(file_id = older, place, NULL)) AS old_val"),
        F.expr("max_by(val, if(file_id = newer, place, NULL)) AS new_val"),
    )
    return compared_cells.filter(
        "NOT (in_older AND in_newer AND old_val <=> new_val)"
    ).selectExpr(
        "newer AS file_id",
        "older AS previous_file_id",
        "city",
        "measure",
        "observed_at",
        "CASE WHEN NOT in_older THEN 'added' WHEN NOT in_newer THEN 'withdrawn' ELSE 'changed' END AS change",
        "old_val",
        "new_val",
    )


def pair_sheets_by_position(files: DataFrame) -> DataFrame:
    """Pair the latest temperature and humidity sheets for each feed and day by record position.

    Both sheets are aggregated into one row before exploding, so the shuffle moves whole files rather than cells.
    """
    keys = ["feed_id", "delivery_day"]
    sheets = files.filter(is_paired_measure()).withColumn(
        "delivery_day", F.to_date("delivered_at")
    )
    shared_cities_sql = """transform(array_intersect(temp_cities, hum_cities), name -> named_struct(
        'city', name,
        'temp_column', int(array_position(temp_cities, name)),
        'hum_column', int(array_position(hum_cities, name))))"""
    paired_sheets = (
        split_files(repartition_if_small(sheets, *keys))
        .groupBy(*keys)
        .agg(*latest_value_per_measure(F.struct("header", "records"), F.col("file_id")))
        .withColumns(
            {
                f"{prefix}_cities": drop_first(f"{prefix}.header")
                for prefix in PAIRED_MEASURES
            }
        )
        .withColumns(
            {
                f"{prefix}_width": F.array_size(f"{prefix}.header")
                for prefix in PAIRED_MEASURES
            }
        )
        .withColumns(
            {f"{prefix}_text": F.col(f"{prefix}.records") for prefix in PAIRED_MEASURES}
        )
        .withColumn("shared", evaluate_once(F.expr(shared_cities_sql)))
    )
    records = paired_sheets.selectExpr(
        *keys,
        "temp_width",
        "hum_width",
        "shared",
        "posexplode(arrays_zip(temp_text, hum_text)) AS (pos, pair)",
    )
    value_cols = []
    for prefix in PAIRED_MEASURES:
        records = records.select(
            "*",
            evaluate_once(csv_cells(F.col(f"pair.{prefix}_text"))).alias(
                f"{prefix}_cells"
            ),
        )
        cell = F.expr(
            f"if(array_size({prefix}_cells) = {prefix}_width, get({prefix}_cells, {prefix}_column), NULL)"
        )
        value_cols.append(parse_number(cell).alias(prefix))
    return records.select("*", F.inline("shared")).select(
        *keys,
        "city",
        F.expr("pos + 1L AS record_no"),
        F.expr("temp_cells[0] AS date_text"),
        *value_cols,
        F.expr("coalesce(temp_cells[0] = hum_cells[0], false) AS same_time"),
    )


def describe_archives(archives: DataFrame) -> DataFrame:
    """Summarise each unpacked archive: status, member count, record counts by validity, city count and time range."""
    archive_cols = ["archive_id", "n_members", "n_sheets", "sheet_bytes"]
    sheets = explode_sheets(
        archives.withColumn("n_sheets", F.array_size("sheets")),
        keep_empty_archives=True,
    )
    records = with_observed_at(
        explode_records(split_files(sheets), keep_empty_files=True)
    )
    cities_once_per_sheet = F.when(
        F.expr("coalesce(record_no, 1) = 1"), drop_first("header")
    )
    archive_stats = records.groupBy(*archive_cols).agg(
        F.count("observed_at").alias("n_sound"),
        F.count_if("ragged").alias("n_ragged"),
        F.expr("count_if(NOT ragged AND observed_at IS NULL) AS n_bad_time"),
        F.size(
            F.array_distinct(F.flatten(F.collect_list(cities_once_per_sheet)))
        ).alias("n_cities"),
        F.min("observed_at").alias("first_time"),
        F.max("observed_at").alias("last_time"),
    )
    count_cols = ("n_sound", "n_ragged", "n_bad_time", "n_cities")
    return archive_stats.selectExpr(
        "archive_id",
        "CASE WHEN n_members IS NULL THEN 'unreadable' WHEN n_sound > 0 THEN 'ok' ELSE 'no_data' END AS status",
        *archive_cols[1:],
        *(f"if(n_members IS NULL, NULL, {name}) AS {name}" for name in count_cols),
        "first_time",
        "last_time",
    )

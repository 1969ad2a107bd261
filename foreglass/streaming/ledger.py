"""Stream deduplication with no limit on how late a duplicate can arrive.

Spark's streaming ``dropDuplicates`` would keep every key in executor state indefinitely and shuffle all
duplicates of a row to one task. This module deduplicates before the shuffle and stores previously seen
keys in a Parquet table, from which each batch reads only its own key range. Segments that cover the same
number of batches are compacted, so the segment count grows logarithmically with the number of batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foreglass.operators.joins import min_max_filter
from foreglass.sources.store import Store, Version

_PARTS_PER_MERGE = 4


def record_unseen_rows(
    batch: DataFrame, keys: Sequence[str], store: Store, version: Version
) -> DataFrame:
    """Append previously unseen rows to the ledger and return them. Assumes rows with equal keys are identical."""

    def read_segments(selected_segments: list[dict]) -> DataFrame:
        return store.spark.read.schema(batch.schema).parquet(
            *(f"{store.root}/{s['folder']}" for s in selected_segments)
        )

    new_rows = batch.distinct()
    segments = store.read_note("ledger", [])
    if segments:
        new_rows = new_rows.join(
            read_segments(segments).filter(min_max_filter(batch, keys)),
            list(keys),
            "left_anti",
        )
    version.write(ledger=new_rows)

    segments.append({"folder": f"{version.name}/ledger", "level": 0})
    while (
        len(segments) >= _PARTS_PER_MERGE
        and segments[-_PARTS_PER_MERGE]["level"] == segments[-1]["level"]
    ):
        level = segments[-1]["level"] + 1
        version.write(
            **{
                f"ledger_{level}": read_segments(
                    segments[-_PARTS_PER_MERGE:]
                ).sortWithinPartitions(*keys)
            }
        )
        segments[-_PARTS_PER_MERGE:] = [
            {"folder": f"{version.name}/ledger_{level}", "level": level}
        ]
    version.write_note("ledger", segments)
    return version.read("ledger")

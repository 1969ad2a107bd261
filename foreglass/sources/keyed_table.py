"""Day-partitioned tables with unique keys, maintained through upserts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreglass.operators.ordering import latest_per_key
from foreglass.runtime import repartition_by_key_range, create_local_df
from foreglass.sources import filesystem
from foreglass.sources.store import Store, Version

_DAY_PARTITION_COLUMN = "stored_day"


@dataclass(frozen=True)
class KeyedTable:
    """A day-partitioned table with a per-version manifest that maps each day to its partition path.

    Upserts merge and rewrite only the affected partitions, so reads are plain scans. For each key, the row that
    sorts highest by ``order`` is kept, so late-arriving rows cannot overwrite newer ones. Without ``order``, the
    last write wins, and upserting a row that matches the ``removed_if`` predicate deletes its key.

    ``day`` is the partition expression, derived from the keys. Without it, upserts rewrite the whole table. For
    large tables, set ``ranges`` to the keys, day first, to range-partition the merge into tasks of bounded size.
    """

    name: str
    schema: str
    keys: list[str]
    order: list[str] | None = None
    removed_if: str = "false"
    day: str = "'all'"
    ranges: list[str] | None = None

    def read(
        self,
        store: Store,
        partition_filter: Callable[[str], bool] | None = None,
        as_of: Version | None = None,
    ) -> DataFrame:
        """Read all day partitions, or only those that match ``partition_filter``.

        Reads the latest published state by default. Pass ``as_of`` to include upserts from an open version.
        """
        manifest = (
            as_of.read_note(self.name) if as_of else store.read_note(self.name, {})
        )
        return self._scan(
            store, map(manifest.get, filter(partition_filter, manifest))
        ).filter(f"NOT ({self.removed_if})")

    def days_in(self, df: DataFrame) -> set[str]:
        """Return the distinct day partition values for a DataFrame that has this table's key columns."""
        return {
            day for (day,) in df.selectExpr(f"string({self.day})").distinct().collect()
        }

    def upsert(self, store: Store, version: Version, updates: DataFrame) -> DataFrame:
        """Upsert rows as part of ``version`` and return them as stored. Keys in ``updates`` must be unique."""
        existing_paths = store.read_note(self.name, {})
        update_paths = self._write(updates, version, f"{self.name}_changes")
        manifest = existing_paths | update_paths
        if overlapping_days := existing_paths.keys() & update_paths.keys():
            existing, incoming = (
                self._scan(store, map(paths.get, overlapping_days))
                for paths in (existing_paths, update_paths)
            )
            manifest = {
                day: path
                for day, path in manifest.items()
                if day not in overlapping_days
            }
            manifest |= self._write(self._merge(existing, incoming), version, self.name)
        version.write_note(self.name, manifest)
        return self._scan(store, update_paths.values())

    def replace_days(self, store: Store, version: Version, df: DataFrame) -> None:
        """Replace the day partitions present in ``df``, leaving other partitions unchanged."""
        version.write_note(
            self.name,
            store.read_note(self.name, {}) | self._write(df, version, self.name),
        )

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        if self.order:
            combined = existing.unionByName(incoming)
            return latest_per_key(
                (
                    repartition_by_key_range(combined, *self.ranges)
                    if self.ranges
                    else combined
                ),
                self.keys,
                self.order,
            )
        return (
            existing.join(incoming, self.keys, "left_anti")
            .unionByName(incoming)
            .filter(f"NOT ({self.removed_if})")
        )

    def _write(self, df: DataFrame, version: Version, table: str) -> dict[str, str]:
        """Write ``df`` partitioned by day and return each day's partition path, relative to the store root."""
        with_day = df.select(
            *StructType.fromDDL(self.schema).names,
            F.expr(self.day).alias(_DAY_PARTITION_COLUMN),
        )
        with_day.write.parquet(version.path(table), partitionBy=_DAY_PARTITION_COLUMN)
        partition_dirs = [
            name
            for name in filesystem.list_names(version.spark, version.path(table))
            if "=" in name
        ]
        return {
            name.partition("=")[2]: f"{version.name}/{table}/{name}"
            for name in partition_dirs
        }

    def _scan(self, store: Store, partition_paths: Iterable[str]) -> DataFrame:
        paths = [f"{store.root}/{path}" for path in sorted(partition_paths)]
        if not paths:
            return create_local_df(store.spark, [], self.schema)
        return store.spark.read.schema(self.schema).parquet(*paths)

"""Versioned job output, stored as numbered directories of plain Parquet, CSV and JSON.

Each run or micro-batch writes its tables to a new directory and then creates a commit marker::

    <output>/v000007/observations/...
    <output>/v000007/quarantine/...
    <output>/_published/v000007.batch-6

Readers only see versions with a marker, so a version's tables are published atomically and an
interrupted job can be rerun safely. Nothing is ever overwritten or deleted. Concurrent writers
to the same output directory are not supported.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreglass.runtime import map_in_parallel, new_scratch_path, create_local_df
from foreglass.sources import filesystem

_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)(?:\.(.+))?")


@dataclass(frozen=True)
class Version:
    """The tables written by a single run or micro-batch."""

    spark: SparkSession
    root: str
    number: int
    label: str
    _schemas: dict[str, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def name(self) -> str:
        return f"v{self.number:06d}"

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.root}/{self.name}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return filesystem.exists(self.spark, self.path(table))

    def write(self, **tables: DataFrame) -> None:
        """Write independent tables to Parquet concurrently."""
        self._schemas.update({table: df.schema for table, df in tables.items()})
        map_in_parallel(
            self.spark,
            lambda table: tables[table].write.parquet(self.path(table)),
            tables,
        )

    def write_screened(self, table: str, df: DataFrame, is_valid: Column) -> DataFrame:
        """Write rows to ``<table>/part=accepted`` or ``<table>/part=quarantine`` in one pass and read them back."""
        flagged = df.withColumn(
            "part", F.when(is_valid, "accepted").otherwise("quarantine")
        )
        self._schemas[table] = flagged.schema
        flagged.write.parquet(self.path(table), partitionBy="part")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read one of this version's Parquet tables."""
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def write_note(self, name: str, content: dict | list) -> None:
        """Write a small JSON metadata file for the next run. It is published together with the tables."""
        filesystem.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(content)
        )

    def read_note(self, name: str) -> dict | list:
        """Read the JSON metadata written by ``write_note``."""
        return json.loads(filesystem.read_text(self.spark, self.path(f"{name}.json")))


class Store:
    """A versioned output store. Uses a new scratch directory if ``root`` is not given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def part(self, name: str) -> "Store":
        """Return a nested store for a pipeline stage that publishes independently."""
        return Store(self.spark, f"{self.root}/{name}")

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, f"{self.root}/_published"),
        )
        published = [
            Version(self.spark, self.root, int(match[1]), match[2])
            for match in matches
            if match
        ]
        return sorted(published, key=lambda version: version.number)

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest published version, optionally filtered by label, or ``None`` if there is no match."""
        return next(
            (v for v in reversed(self.versions()) if label in (None, v.label)), None
        )

    def current(self) -> Version:
        """Return the latest published version, raising ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return latest

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[Version]:
        """Open a new version for writing. It is published only if the ``with`` block exits without an exception."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.root),
        )
        next_number = max((int(match[1]) for match in matches if match), default=0) + 1
        version = Version(self.spark, self.root, next_number, label)
        yield version
        filesystem.write_text(
            self.spark, f"{self.root}/_published/{version.name}.{label}"
        )

    def publish(self, **tables: DataFrame) -> Version:
        """Write independent tables and publish them as one new version."""
        with self.new_version() as version:
            version.write(**tables)
        return version

    def read(self, table: str) -> DataFrame:
        """Read a snapshot table from the latest published version."""
        return self.current().read(table)

    def read_note(self, name: str, default: dict | list) -> dict | list:
        """Return the latest published JSON metadata with this name, or ``default`` if there is none."""
        matching_versions = (
            version
            for version in reversed(self.versions())
            if version.has(f"{name}.json")
        )
        return next((version.read_note(name) for version in matching_versions), default)

    def read_latest(self, table: str, schema: str | StructType) -> DataFrame:
        """Read a table's latest snapshot with an explicit schema; empty if nothing is published."""
        return self._read(self.versions()[-1:], table, schema, "parquet")

    def read_appended(
        self, table: str, schema: str | StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read an append-only table across all published versions; empty if nothing is published."""
        return self._read(self.versions(), table, schema, file_format)

    def _read(
        self,
        versions: list[Version],
        table: str,
        schema: str | StructType,
        file_format: str,
    ) -> DataFrame:
        if not versions:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            [version.path(table) for version in versions], file_format, schema
        )

"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a folder in place loses the old rows if the job fails, and is not possible for a job
that also reads that folder. Instead, every write goes to a new subfolder, and a manifest written
last lists the folders that make up the current release:

    <folder>/<table>/release=<id>/[year=2024/]part-...parquet
    <folder>/releases/0000000007.json
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platebook.errors import NoDataError
from platebook.operators.frames import empty_dataframe
from platebook.runtime.location import StoragePath, ManagedFolder


@dataclass
class Release:
    """A consistent snapshot of the tables, with writer-supplied metadata in `notes`."""

    root: StoragePath
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def schema(self, table: str) -> StructType:
        if table not in self:
            raise NoDataError(f"no table {table} has been published in {self.root}")
        return StructType.fromJson(self.tables[table]["schema"])

    def folders(self, table: str) -> list[StoragePath]:
        return [self.root / folder for folder in self.tables[table]["folders"]]

    def partitions(self, table: str) -> dict[int, StoragePath]:
        """Map each partition value to its folder; the result is empty if the table does not exist."""
        folders = self.folders(table) if table in self else []
        return {int(folder.name.partition("=")[2]): folder for folder in folders}

    def uses(self, path: StoragePath) -> bool:
        """Return whether any table references data under `path`, the output folder of a write."""
        referenced_folders = (
            folder for table in self.tables for folder in self.folders(table)
        )
        return any(folder.uri.startswith(path.uri) for folder in referenced_folders)

    def read(
        self, table: str, partition_values: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions; later releases do not affect the result."""
        spark = self.root.spark
        schema = self.schema(table)
        if partition_values is None:
            uris = [folder.uri for folder in self.folders(table)]
        else:
            uris = [
                path.uri
                for value, path in self.partitions(table).items()
                if value in partition_values
            ]
        if not uris:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", (self.root / table).uri)
        return reader.parquet(*uris).drop("release")


@dataclass
class DraftRelease(Release):
    """An uncommitted release. Tables that are not rewritten carry over from the base release."""

    written: list[ManagedFolder] = field(default_factory=list)

    def write(self, table: str, df: DataFrame) -> None:
        """Replace the whole table."""
        target = self._new_folder(table)
        df.write.parquet(target.uri)
        self._record(table, df, [target])

    def write_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_column: str,
        retained_partitions: Iterable[int] = (),
    ) -> None:
        """Replace the table with `df`, partitioned by the integer `partition_column`.

        Existing partitions listed in `retained_partitions` stay in the table without being copied.
        """
        existing_partitions = self.partitions(table)
        target = self._new_folder(table)
        df.write.partitionBy(partition_column).parquet(target.uri)
        self._record(
            table,
            df,
            [existing_partitions[value] for value in retained_partitions]
            + target.children(),
        )

    def _new_folder(self, table: str) -> ManagedFolder:
        folder = ManagedFolder(self.root / table, f"release=r{self.number}-")
        self.written.append(folder)
        return folder

    def _record(self, table: str, df: DataFrame, folders: list[StoragePath]) -> None:
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": [folder.uri.removeprefix(f"{self.root}/") for folder in folders],
        }


class ReleaseStore:
    """A folder of versioned tables and their release history."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark = spark
        self.root = StoragePath(spark, folder).absolute()
        self._index = self.root / "releases"
        self._written: list[ManagedFolder] = []
        self._last_seen = 0

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return next(iter(self._latest(1)), Release(self.root))

    def read(self, table: str) -> DataFrame:
        """Read the table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def publish(
        self, based_on: Release | None = None, **notes: object
    ) -> Iterator[DraftRelease]:
        """Yield a draft release and commit it atomically if the `with` block exits without error.

        Raises `FileExistsError` if another job has published since the block began, or since the
        release `based_on` from which the new tables were derived.
        """
        base = based_on or self.current()
        draft = DraftRelease(
            self.root, base.number + 1, dict(base.tables), base.notes | notes
        )
        try:
            yield draft
        except Exception:
            for folder in draft.written:
                folder.remove()
            raise
        manifest = json.dumps(
            {"number": draft.number, "tables": draft.tables, "notes": draft.notes}
        )
        self._entry(draft.number).create(manifest)
        self._written += draft.written

    def unused_folders(self, keep_releases: int = 2) -> list[str]:
        """List folders that the latest releases do not reference, for a retention job to delete.

        Call this only while no job is writing, because uncommitted folders are listed too.
        """
        releases = self._latest(keep_releases)
        table_folders = (
            child for child in self.root.children() if child.name != self._index.name
        )
        data_folders = (
            folder
            for table_folder in table_folders
            for folder in table_folder.children()
        )
        return [
            folder.uri
            for folder in data_folders
            if folder.name.startswith("release=")
            and not any(release.uses(folder) for release in releases)
        ]

    def discard_own_unused(self, keep_releases: int) -> None:
        """Delete folders written by this instance that the latest releases no longer reference."""
        releases = self._latest(keep_releases)
        for folder in list(self._written):
            if not any(release.uses(folder) for release in releases):
                folder.remove()
                self._written.remove(folder)

    def _latest(self, count: int) -> list[Release]:
        """Return the latest `count` releases, newest first.

        The manifest folder is listed only once, since a stream adds a manifest with every batch.
        """
        if not self._last_seen:
            names = (
                manifest.name.removesuffix(".json")
                for manifest in self._index.children()
            )
            self._last_seen = max(map(int, names), default=0)
        while self._entry(self._last_seen + 1).exists():
            self._last_seen += 1
        manifests = map(self._entry, range(self._last_seen, 0, -1)[:count])
        return [
            Release(self.root, **json.loads(manifest.first_line()))
            for manifest in manifests
        ]

    def _entry(self, release_number: int) -> StoragePath:
        return self._index / f"{release_number:010}.json"

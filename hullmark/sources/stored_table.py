"""A manifest-based Parquet table with atomic appends and upserts.

Plain Spark cannot overwrite a table that it is reading, and an interrupted overwrite loses data. Every update
therefore writes new folders and then commits a small manifest listing the active folders. Readers see the previous
version until the commit. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hullmark.sources import files

MAX_REWRITE_BYTES = 1024**3
MAX_DELTAS = 16

_UNPARTITIONED_KEY = "all"


@dataclass(frozen=True)
class TableLayout:
    """The name, schema, partitioning and merge logic of a stored table.

    ``day`` is an optional SQL expression for the partition date. ``merge`` reduces rows with the same key to one;
    it must give the same result however the rows are split across merge steps. ``tombstone`` is a SQL predicate
    that identifies delete markers.
    """

    name: str
    schema: str
    day: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    tombstone: str | None = None

    def open(self, spark: SparkSession, output_dir: str) -> StoredTable:
        return StoredTable(spark, f"{output_dir}/{self.name}", self)


class _DataFolder(NamedTuple):
    """A manifest entry: compacted data for one date partition, or a delta of later rows for any partitions."""

    path: str
    days: list[str]
    is_delta: bool
    batch_id: int | None


def _get_delta_days(folders: Iterable[_DataFolder]) -> set[str]:
    return {day for folder in folders if folder.is_delta for day in folder.days}


class StoredTable:
    """A table in a job's output folder. Writes with a ``batch_id`` are idempotent: committed batches are skipped."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.version = self._latest_version()
        self._batch_id = None
        self._folders = []
        self._schema = StructType.fromDDL(layout.schema)
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self._batch_id = manifest["batch_id"]
            self._folders = [_DataFolder(*folder) for folder in manifest["folders"]]

    @property
    def days(self) -> set[str]:
        """The non-empty partitions."""
        return {day for folder in self._folders for day in folder.days}

    def read(
        self, days: Iterable | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows of all partitions or the given ``days``, optionally excluding the last batch's append."""
        days = None if days is None else set(map(str, days))
        folders = [
            folder
            for folder in self._folders_of(days)
            if before_batch is None or folder.batch_id != before_batch
        ]
        days_to_merge = _get_delta_days(folders) if self.layout.merge else set()
        rows = self._scan(
            [folder for folder in folders if days_to_merge.isdisjoint(folder.days)],
            days,
        )
        if not days_to_merge:
            return rows
        return rows.union(
            self._merged(
                self._scan(
                    [
                        folder
                        for folder in folders
                        if days_to_merge.intersection(folder.days)
                    ],
                    days,
                )
            )
        )

    def append(
        self, rows: DataFrame, batch_id: int | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Append rows without a shuffle. Return the written rows and their partition dates."""
        if not self.has_applied(batch_id):
            if sum(folder.is_delta for folder in self._folders) >= MAX_DELTAS:
                self.compact()
            delta = _DataFolder(self._new_folder(), [], True, batch_id)
            rows.to(self._schema).write.parquet(f"{self.path}/{delta.path}")
            self._commit(
                [
                    *self._folders,
                    delta._replace(days=self.days_of(self._scan([delta]))),
                ],
                batch_id,
            )
        return self._scan(self._folders[-1:]), self._folders[-1].days

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int | None = None,
        days: Iterable | None = None,
    ) -> None:
        """Upsert rows using the layout's ``merge``. Passing ``days`` that cover the changes avoids an extra scan.

        Affected partitions are rewritten immediately while that is cheap (copy-on-write). In a large table the
        changes are stored as a delta (merge-on-read), so write cost scales with batch size rather than table size.
        """
        if self.has_applied(batch_id):
            return
        changes = changes.to(self._schema)
        folders = self._folders_of(
            set(map(str, self.days_of(changes) if days is None else days))
        )
        if (
            _get_delta_days(folders)
            or sum(map(self._size_of, folders)) > MAX_REWRITE_BYTES
        ):
            self.append(self.layout.merge(changes), batch_id)
        else:
            self._replace(
                folders, self._merged(self._scan(folders).union(changes)), batch_id
            )

    def compact(self) -> None:
        """Compact all deltas into their date partitions.

        Partitions without deltas are not rewritten, nor are the large folders of an append-only table.
        """
        folders = self._folders_of(_get_delta_days(self._folders))
        if self.layout.merge:
            self._replace(folders, self._merged(self._scan(folders)), None)
        else:
            folders_to_compact = [
                folder
                for folder in folders
                if folder.is_delta or self._size_of(folder) <= MAX_REWRITE_BYTES
            ]
            self._replace(folders_to_compact, self._scan(folders_to_compact), None)

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to."""
        if self.layout.day is None:
            return [_UNPARTITIONED_KEY]
        return rows.selectExpr(
            f"CAST(collect_set({self.layout.day}) AS array<string>)"
        ).first()[0]

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch, or a later one, has already been committed."""
        return None not in (batch_id, self._batch_id) and batch_id <= self._batch_id

    def current_folders(self) -> list[str]:
        """Return the active folders. A retention job may remove the others under ``data``; this class deletes nothing."""
        return [f"{self.path}/{folder.path}" for folder in self._folders]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders_of(self, days: set[str] | None) -> list[_DataFolder]:
        return [
            folder
            for folder in self._folders
            if days is None or days.intersection(folder.days)
        ]

    def _size_of(self, folder: _DataFolder) -> int:
        return files.get_dir_size(self.spark, f"{self.path}/{folder.path}")

    def _scan(
        self, folders: list[_DataFolder], days: set[str] | None = None
    ) -> DataFrame:
        rows = self.spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{folder.path}" for folder in folders)
        )
        if days and any(not days.issuperset(folder.days) for folder in folders):
            return rows.filter(expr(self.layout.day).isin(days))
        return rows if folders else rows.limit(0)

    def _merged(self, rows: DataFrame) -> DataFrame:
        merged = self.layout.merge(rows).to(self._schema)
        return (
            merged.filter(f"NOT ({self.layout.tombstone})")
            if self.layout.tombstone
            else merged
        )

    def _replace(
        self, old_folders: list[_DataFolder], rows: DataFrame, batch_id: int | None
    ) -> None:
        new_folder = self._new_folder()
        if self.layout.day is None:
            rows.write.parquet(f"{self.path}/{new_folder}")
            partition_paths = {_UNPARTITIONED_KEY: new_folder}
        else:
            rows_with_date = rows.withColumn("date", expr(self.layout.day)).hint(
                "rebalance", "date"
            )
            rows_with_date.write.parquet(
                f"{self.path}/{new_folder}", partitionBy="date"
            )
            names = files.list_names(self.spark, f"{self.path}/{new_folder}")
            partition_paths = {
                name.removeprefix("date="): f"{new_folder}/{name}"
                for name in names
                if name.startswith("date=")
            }
        retained_folders = [
            folder
            for folder in self._folders
            if folder.days and folder not in old_folders
        ]
        self._commit(
            retained_folders
            + [
                _DataFolder(path, [day], False, None)
                for day, path in partition_paths.items()
            ],
            batch_id,
        )

    def _new_folder(self) -> str:
        return f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, folders: list[_DataFolder], batch_id: int | None) -> None:
        batch_id = self._batch_id if batch_id is None else batch_id
        manifest = json.dumps({"batch_id": batch_id, "folders": folders})
        files.write_text_atomically(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version, self._batch_id, self._folders = (
            self.version + 1,
            batch_id,
            folders,
        )

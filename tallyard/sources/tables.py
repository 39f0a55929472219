"""Versioned result tables with atomic replace, append and merge operations.

Spark's own overwrite deletes the old files before it writes the new ones, so a job that fails
midway leaves no table, and a job cannot read the table it is overwriting. Here Spark writes every
change to a new folder, and a small version file then lists the folders that make up the table::

    <path>/data/<write id>/[part=<value>/]part-*
    <path>/versions/0000000007.json

Nothing is deleted; :meth:`StoredTable.superseded_folders` lists what a retention job can remove.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, regexp_extract
from pyspark.sql.types import StructType

from tallyard.plans.joins import fits_broadcast, lookup_join
from tallyard.sources.folders import Folder
from tallyard.sources.formats import PARQUET, FileFormat

# Compaction threshold, in folders per partition, for jobs that append repeatedly.
MAX_LIVE_FOLDERS = 12

_VERSION_FILES = "[0-9]*.json"
_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"
_DATA_FOLDER_PATTERN = rf"(data/[0-9a-f]+(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+$"


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


def batch_from_fingerprints(*fingerprints: str | None) -> Batch | None:
    """Build a batch key from input fingerprints so that unchanged inputs are not reprocessed."""
    return (
        None if None in fingerprints else Batch(" ".join(["made from", *fingerprints]))
    )


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]
    applied: dict[str, int]

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.applied.get(batch.source, -1) >= batch.number


class StoredTable:
    """A versioned table under ``path`` with atomic commits.

    A write's ``batch`` is committed together with its rows, and replays of that batch are skipped.
    This makes reruns and stream restarts idempotent.

    ``partition_by`` is a low-cardinality expression with path-safe values, such as a month label.
    It enables partition pruning on reads, and a merge rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        partition_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._part = (
            None
            if partition_by is None
            else coalesce(partition_by, lit(_NULL_PARTITION))
        )
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._last_seen = _TableVersion(0, [], {})

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def fingerprint(self) -> str | None:
        """Return a hash of the current folder list, stable across copies, or None if unwritten."""
        version = self._current()
        return (
            sha256(" ".join(version.folders).encode()).hexdigest()
            if version.number
            else None
        )

    def last_applied(self, source: str) -> int:
        """Return the last committed batch number for ``source``, or -1 if there is none."""
        return self._current().applied.get(source, -1)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._current().includes(batch)

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return self._absolute(self._current().folders)

    def superseded_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes. Call only while no job is writing."""
        all_folders = [
            name
            for write_id in self._data.names("*")
            for name in self._folders_of(write_id)
        ]
        return self._absolute(sorted(set(all_folders) - set(self._current().folders)))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [row[0] for row in df.select(self._part).distinct().collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally only ``partitions``. An unwritten table is empty."""
        return self._scan(_filter_by_partitions(self._current().folders, partitions))

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df`` and reset the history of applied batches."""
        version = self._current()
        if not version.includes(batch):
            self._commit(
                version._replace(applied={}), self._write(self._laid_out(df)), batch
            )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` without rewriting existing rows."""
        version = self._current()
        if not version.includes(batch):
            self._commit(
                version, version.folders + self._write(self._laid_out(df)), batch
            )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        remove: DataFrame | None = None,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Delete the stored rows whose ``keys`` occur in ``remove``, then insert ``df``.

        ``remove`` defaults to ``df``, which makes this an upsert. Both are evaluated more than
        once, so cache them if they are expensive. Pass the ``partitions`` that can contain the
        keys, if known, to skip the scan that locates them.
        """
        version = self._current()
        affected_folders = _filter_by_partitions(version.folders, partitions)
        if version.includes(batch) or not affected_folders:
            self.append(df, batch)
            return

        delete_keys_df = (df if remove is None else remove).select(*keys)
        can_broadcast = fits_broadcast(delete_keys_df)
        if can_broadcast:
            delete_keys_df = broadcast(delete_keys_df)
        if partitions is None and len(affected_folders) > 1:
            affected_folders = self._folders_holding(delete_keys_df, affected_folders)

        retained_df = lookup_join(
            self._scan(affected_folders), delete_keys_df, keys, "left_anti"
        )
        if can_broadcast:
            # The broadcast join does not shuffle retained rows, so they need no rebalancing.
            df = retained_df.unionByName(self._laid_out(df))
        else:
            df = self._laid_out(retained_df.unionByName(df.to(self.schema)))
        unchanged_folders = sorted(set(version.folders) - set(affected_folders))
        self._commit(version, unchanged_folders + self._write(df), batch)

    def compact(
        self,
        max_folders: int = 1,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the smallest folders of each partition that has more than ``max_folders``.

        A folder larger than all smaller ones combined is skipped if the limit allows, so compacting
        after every append rewrites each row only a few times. ``combine`` can aggregate the
        compacted rows, for example by summing them per key.
        """
        version = self._current()
        folders_to_compact = [
            folder
            for partition, count in Counter(map(_partition_of, version.folders)).items()
            if count > max_folders
            for folder in self._smallest(
                _filter_by_partitions(version.folders, [partition]),
                count - max_folders + 1,
            )
        ]
        if folders_to_compact:
            df = (
                combine(self._scan(folders_to_compact))
                if combine
                else self._scan(folders_to_compact)
            )
            df = self._laid_out(df.hint("rebalance") if self._part is None else df)
            unchanged_folders = sorted(set(version.folders) - set(folders_to_compact))
            self._commit(version, unchanged_folders + self._write(df), None)

    def _smallest(self, folders: list[str], min_count: int) -> list[str]:
        sizes = {
            folder: self._data.size(folder.removeprefix("data/")) for folder in folders
        }
        selected, selected_bytes = [], 0
        for folder in sorted(folders, key=sizes.get):
            if len(selected) >= min_count and sizes[folder] > selected_bytes:
                break
            selected.append(folder)
            selected_bytes += sizes[folder]
        return selected

    def _current(self) -> _TableVersion:
        """Return the latest table version.

        Version numbers are consecutive, so a cached version is reused without listing the version
        files unless the next one exists.
        """
        cached_number = self._last_seen.number
        if not cached_number or self._versions.has(_version_file(cached_number + 1)):
            if name := self._versions.last_name(_VERSION_FILES):
                self._last_seen = _TableVersion(
                    **json.loads(self._versions.read_text(name))
                )
        return self._last_seen

    def _commit(
        self, previous: _TableVersion, folders: list[str], batch: Batch | None
    ) -> None:
        applied = previous.applied | ({batch.source: batch.number} if batch else {})
        version = _TableVersion(previous.number + 1, folders, applied)
        self._versions.publish_text(
            _version_file(version.number), json.dumps(version._asdict())
        )
        self._last_seen = version

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance it by partition, if partitioned.

        A small partition gets one task and thus one file; a large one is split across many.
        """
        df = df.to(self.schema)
        if self._part is None:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._part)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        if self._part is None:
            writer = self._format.writer(df)
        else:
            writer = self._format.writer(
                df.withColumn(_PARTITION_COLUMN, self._part)
            ).partitionBy(_PARTITION_COLUMN)
        writer.save(f"{self.path}/data/{write_id}")
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> list[str]:
        if self._part is None:
            return [f"data/{write_id}"]
        return [
            f"data/{write_id}/{name}"
            for name in self._data.names(f"{write_id}/{_PARTITION_COLUMN}=*")
        ]

    def _folders_holding(self, keys_df: DataFrame, folders: list[str]) -> list[str]:
        stored_df = self._scan(folders).select(
            *keys_df.columns,
            regexp_extract("_metadata.file_path", _DATA_FOLDER_PATTERN, 1).alias(
                _PARTITION_COLUMN
            ),
        )
        matched_df = lookup_join(stored_df, keys_df, keys_df.columns, "left_semi")
        return [
            row[0] for row in matched_df.select(_PARTITION_COLUMN).distinct().collect()
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self._format.read(self.spark, self._absolute(folders), self.schema)

    def _absolute(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _filter_by_partitions(
    folders: list[str], partitions: Collection[str] | None
) -> list[str]:
    if partitions is None:
        return folders
    return [folder for folder in folders if _partition_of(folder) in partitions]


def _partition_of(folder: str) -> str:
    return folder.partition("=")[2]

"""Incrementally updated tables, stored as one Parquet directory per version.

A version is committed once Spark has written its _SUCCESS marker, and earlier versions are never modified.
A job that fails mid-write therefore leaves the previous state readable.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castlake.sources import files, scratch

_VERSION_FOLDER_PATTERN = re.compile(r"v(-?\d+)")


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions under one directory."""

    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [version for version in self._begun() if self.is_committed(version)]

    def versions_up_to(self, max_version: int | None) -> list[int]:
        return [
            version
            for version in self.versions()
            if max_version is not None and version <= max_version
        ]

    def latest_version(self) -> int | None:
        return next(filter(self.is_committed, reversed(self._begun())), None)

    def is_committed(self, version: int) -> bool:
        return files.exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing has been committed."""
        latest = self.latest_version()
        return self.read_versions([] if latest is None else [latest])

    def read_up_to(self, max_version: int | None) -> DataFrame:
        """Read an append-only table up to and including `max_version`. The result is empty if it is None."""
        return self.read_versions(self.versions_up_to(max_version))

    def read_versions(self, versions: list[int]) -> DataFrame:
        if not versions:
            return scratch.empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version (by default the next), overwriting any output of a failed attempt, and read it back."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(version))
        return self.read_versions([version])

    def commit_once(self, df: DataFrame, version: int) -> None:
        """Commit a micro-batch idempotently, skipping the write if the version is already committed."""
        if self.is_committed(version):
            # A replayed batch must still be evaluated, or the stream would not commit its state store.
            df.write.format("noop").mode("append").save()
        else:
            self.commit(df, version)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _begun(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table that upserts micro-batches at a cost proportional to the batch size.

    `merge` reduces any mix of existing and new rows to one row per key. Each batch writes only its
    own rows, which are merged at read time. Every `compact_every` batches the table is compacted
    into a full snapshot, which bounds read amplification.
    """

    log: VersionedTable
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch ids must be consecutive from 0; replaying a batch has no effect."""
        if batch_id % self.compact_every == 0:
            batch_df = batch_df.unionByName(self._unmerged())
        self.log.commit_once(self.merge(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.merge(self._unmerged())

    def _unmerged(self) -> DataFrame:
        latest = self.log.latest_version()
        if latest is None:
            return self.log.read_versions([])
        return self.log.read_versions(
            list(range(latest - latest % self.compact_every, latest + 1))
        )

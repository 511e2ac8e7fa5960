"""Data lake layout. Every table is partitioned by snapshot, and each partition is overwritten as a unit."""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castlake.session import run_concurrently
from castlake.sources import files, scratch
from castlake.sources.catalogue import SILVER_CHARACTER_SCHEMA, SILVER_EVENT_SCHEMA

logger = logging.getLogger(__name__)

_SNAPSHOT_FOLDER_PATTERN = re.compile(r"uploaded_at=(-?\d+)")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at <root>/<parent>/uploaded_at=<snapshot>/<leaf>."""

    parent: str
    schema: str
    leaf: str = ""


SILVER_CHARACTERS = Table("silver/characters", SILVER_CHARACTER_SCHEMA)
SILVER_EVENTS = Table("silver/events", SILVER_EVENT_SCHEMA)


@dataclass(frozen=True)
class Lake:
    """A root folder containing the landing, silver and gold layers."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("The lake's root must not be empty.")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root` or, if it is None, an empty temporary lake deleted on application exit."""
        if root is None:
            root = scratch.create_temp_folder(spark, "lake")
            logger.info(
                "No root was given; keeping tables under %s until the application ends.",
                root,
            )
        return cls(spark, root)

    def snapshot_folder(self, parent: str, snapshot: int) -> str:
        return f"{self.root}/{parent}/uploaded_at={snapshot}"

    def snapshots_under(self, parent: str) -> list[int]:
        """List the snapshots that have a partition folder under `parent`, oldest first."""
        matches = map(
            _SNAPSHOT_FOLDER_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.root}/{parent}"),
        )
        return sorted(int(match[1]) for match in matches if match)

    def path(self, table: Table, snapshot: int) -> str:
        return f"{self.snapshot_folder(table.parent, snapshot)}/{table.leaf}".rstrip(
            "/"
        )

    def snapshots(self, table: Table) -> list[int]:
        """List a table's snapshots, oldest first, excluding incomplete writes."""
        return [
            snapshot
            for snapshot in self.snapshots_under(table.parent)
            if self._is_written(table, snapshot)
        ]

    def read(self, table: Table, snapshots: Iterable[int] | None = None) -> DataFrame:
        """Read the given snapshots of a table (all by default) without listing any other partition."""
        selected_snapshots = (
            self.snapshots(table)
            if snapshots is None
            else self._written(table, snapshots)
        )
        if not selected_snapshots:
            return scratch.empty(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.root}/{table.parent}"
        )
        df = reader.parquet(
            *(self.path(table, snapshot) for snapshot in selected_snapshots)
        )
        return df.select(
            "uploaded_at", *(column for column in df.columns if column != "uploaded_at")
        )

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a stream that picks up each snapshot once it is written."""
        base_path = f"{self.root}/{table.parent}"
        reader = files.create_stream_reader(self.spark, table.schema).option(
            "basePath", base_path
        )
        return reader.parquet(f"{base_path}/uploaded_at=*/{table.leaf}")

    def write(self, table: Table, snapshot: int, df: DataFrame) -> None:
        """Overwrite one snapshot of a table."""
        df.drop("uploaded_at").write.mode("overwrite").parquet(
            self.path(table, snapshot)
        )

    def write_summary(
        self, table: Table, snapshots: Sequence[int], df: DataFrame
    ) -> None:
        """Overwrite snapshots of a per-leader or per-year aggregate, each as a single file sorted by all columns.

        The aggregate is computed once for all snapshots. A snapshot with no rows is written as an empty table.
        """
        summary_df = scratch.materialize(df) if len(snapshots) > 1 else df

        def write_snapshot(snapshot: int) -> None:
            snapshot_df = summary_df.filter(col("uploaded_at") == snapshot)
            self.write(
                table,
                snapshot,
                snapshot_df.coalesce(1).sortWithinPartitions(*summary_df.columns),
            )

        run_concurrently(self.spark, write_snapshot, snapshots)

    def write_snapshots(
        self, table: Table, df: DataFrame, derived_from: DataFrame | None = None
    ) -> None:
        """Overwrite only the snapshots present in `df`, in one pass using dynamic partition overwrite.

        If `df` is a filtered result, pass its input as `derived_from`. An existing snapshot that
        is in the input but no longer produces any rows is then truncated instead of left stale.
        """
        if table.leaf:
            raise ValueError(
                f"{table.leaf} lies below its snapshot folder; write it one snapshot at a time."
            )
        existing_snapshots = self.snapshots(table) if derived_from is not None else []
        if existing_snapshots:
            reprocessed_df = (
                derived_from.select("uploaded_at")
                .filter(col("uploaded_at").isin(existing_snapshots))
                .distinct()
            )
            for (snapshot,) in reprocessed_df.subtract(
                df.select("uploaded_at").distinct()
            ).collect():
                self.write(table, snapshot, scratch.empty(self.spark, table.schema))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("uploaded_at").parquet(f"{self.root}/{table.parent}")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        snapshot: int | None,
        derived_from: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite and read back `snapshot`. If it is None, overwrite all snapshots in `df` and read the full table."""
        if snapshot is None:
            self.write_snapshots(table, df, derived_from)
            return self.read(table)
        self.write(table, snapshot, df)
        return self.read(table, [snapshot])

    def _is_written(self, table: Table, snapshot: int) -> bool:
        # A killed write leaves its task output in _temporary; a failed write leaves an empty folder.
        path = self.path(table, snapshot)
        return files.has_entries(self.spark, path) and not files.exists(
            self.spark, f"{path}/_temporary"
        )

    def _written(self, table: Table, snapshots: Iterable[int]) -> list[int]:
        requested_snapshots = list(snapshots)
        for snapshot in requested_snapshots:
            if not self._is_written(table, snapshot):
                raise FileNotFoundError(
                    f"No finished table at {self.path(table, snapshot)}"
                )
        return requested_snapshots

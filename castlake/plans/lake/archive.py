"""A deduplicated archive of old silver snapshots that can restore any snapshot exactly."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from castlake.operators.joins import null_safe_join
from castlake.plans.lake.backfill import import_history
from castlake.session import run_concurrently
from castlake.sources import scratch, tables
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake, Table
from castlake.sources.versioned import VersionedTable

DEFAULT_RETAINED_SNAPSHOTS = 2

_SILVER_TABLES = {
    "silver_characters": SILVER_CHARACTERS,
    "silver_events": SILVER_EVENTS,
}
_METADATA_COLUMNS = ("uploaded_at", "run_date")


def content_digest(rows: DataFrame) -> Column:
    """Return a SHA-256 hash of all columns of a silver row except `uploaded_at` and `run_date`."""
    row_json = to_json(
        struct(*rows.drop(*_METADATA_COLUMNS).columns), {"ignoreNullFields": "false"}
    )
    return unhex(sha2(row_json, 256))


class SnapshotArchive:
    """The archive of one silver table. Each run commits a version, named after its latest snapshot, to two tables:

    * contents: the distinct rows not stored in any earlier version, keyed by digest.
    * occurrences: the row count per snapshot and digest. It is committed last, after the restore is verified.
    """

    def __init__(self, lake: Lake, table: Table):
        self._lake, self._table = lake, table
        archive_path = f"{lake.root}/archive/{table.parent}"
        self._no_rows = scratch.empty(lake.spark, table.schema)
        content_schema = (
            f"digest binary, {self._no_rows.drop(*_METADATA_COLUMNS).schema.toDDL()}"
        )
        self.contents = VersionedTable(
            lake.spark, f"{archive_path}/contents", content_schema
        )
        occurrence_schema = (
            "digest binary, uploaded_at bigint, run_date date, copies bigint"
        )
        self._occurrences = VersionedTable(
            lake.spark, f"{archive_path}/occurrences", occurrence_schema
        )

    def restore(self) -> DataFrame:
        """Return the original rows of all archived snapshots. Filter by `uploaded_at` to restore one."""
        latest_version = self._occurrences.latest_version()
        return self._expand(
            self._occurrences.read_up_to(latest_version), latest_version
        )

    def add_expired(self, keep: int = DEFAULT_RETAINED_SNAPSHOTS) -> list[int]:
        """Archive all but the latest `keep` live snapshots and return those added, which are now safe to drop."""
        latest_version = self._occurrences.latest_version()
        live_snapshots = self._lake.snapshots(self._table)
        expired = [
            snapshot
            for snapshot in live_snapshots[: max(len(live_snapshots) - keep, 0)]
            if latest_version is None or snapshot > latest_version
        ]
        if not expired:
            return []
        source_df = self._lake.read(self._table, expired)
        hashed_df = source_df.withColumn("digest", content_digest(source_df))
        deduplicated_df = hashed_df.drop(*_METADATA_COLUMNS).dropDuplicates(["digest"])
        self.contents.commit(
            deduplicated_df.join(
                self.contents.read_up_to(latest_version), "digest", "left_anti"
            ),
            expired[-1],
        )
        occurrences = scratch.materialize(
            hashed_df.groupBy("digest", *_METADATA_COLUMNS).agg(
                count("*").alias("copies")
            )
        )

        restored_df = self._expand(occurrences, expired[-1])
        reconciliation_df = restored_df.withColumn("side", lit(1)).union(
            source_df.select("*", lit(-1))
        )
        if (
            not reconciliation_df.groupBy(*source_df.columns)
            .agg(F.sum("side").alias("excess"))
            .filter("excess != 0")
            .isEmpty()
        ):
            raise RuntimeError(
                f"The archive of {self._table.parent} does not restore the snapshots {expired}."
            )
        self._occurrences.commit(occurrences, expired[-1])
        scratch.release(occurrences)
        return expired

    def _expand(self, occurrences: DataFrame, version: int | None) -> DataFrame:
        joined_df = null_safe_join(
            occurrences, self.contents.read_up_to(version), ["digest"]
        )
        return joined_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
            *self._no_rows.columns
        )


def describe_snapshots(live_df: DataFrame, restored_df: DataFrame) -> DataFrame:
    """Return each snapshot's `location`, row count, number of first-seen digests, and total text size in bytes."""

    def sum_byte_lengths(*columns: Column | str) -> Column:
        return sum(
            zeroifnull(octet_length(column)).cast("bigint") for column in columns
        )

    text_bytes = sum_byte_lengths(
        *(name for name, dtype in live_df.dtypes if dtype == "string")
    )
    if "characters" in live_df.columns:
        text_bytes += sum_byte_lengths(
            concat_ws("", "characters.character_name", "characters.character_id")
        )
    combined_df = live_df.withColumn("location", lit("live")).union(
        restored_df.withColumn("location", lit("archive"))
    )
    digest_stats = combined_df.groupBy(
        content_digest(live_df).alias("digest"), "uploaded_at", "location"
    ).agg(count("*").alias("row_count"), F.sum(text_bytes).alias("text_bytes"))
    is_new = col("uploaded_at") == F.min("uploaded_at").over(
        Window.partitionBy("digest")
    )
    return (
        digest_stats.withColumn("is_new", is_new)
        .groupBy("uploaded_at", "location")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if("is_new").alias("new_contents"),
            F.sum("text_bytes").alias("text_bytes"),
        )
    )


def archive_old_snapshots(
    spark: SparkSession, data_dir: str, keep: int = DEFAULT_RETAINED_SNAPSHOTS
) -> DataFrame:
    """Copy silver to a scratch lake, archive all but the latest `keep` snapshots, and return per-snapshot stats."""
    lake = Lake.at(spark, None)
    import_history(lake, tables.silver(spark, data_dir))

    def archive_table(table_name: str) -> DataFrame:
        table = _SILVER_TABLES[table_name]
        archive = SnapshotArchive(lake, table)
        for snapshot in archive.add_expired(keep):
            lake.write(table, snapshot, scratch.empty(spark, table.schema))
        return describe_snapshots(lake.read(table), archive.restore()).select(
            lit(table_name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, archive_table, _SILVER_TABLES)
    )

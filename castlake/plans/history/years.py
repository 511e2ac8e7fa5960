"""Restatements and incremental updates of the yearly metrics as new snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    max_by,
    xxhash64,
)

from castlake.operators.joins import null_safe_join
from castlake.operators.snapshots import (
    filter_snapshots,
    align_with_previous_snapshot,
    list_snapshots,
)
from castlake.plans.views import (
    explode_years,
    has_member_id,
    member_entries,
    with_dates,
)
from castlake.sources import tables
from castlake.sources.lake import Lake
from castlake.sources.versioned import VersionedTable

_EVENT_SCHEMA = (
    "id bigint, checksum bigint, since bigint, replaces bigint, "
    "start_at string, end_at string, member_ids array<string>"
)


def find_restated_years(events: DataFrame) -> DataFrame:
    """Return the years whose set of characters differs from the previous snapshot, even if the count is unchanged."""
    character_years = (
        explode_years(member_entries(events))
        .select("uploaded_at", "event_year", "character_id")
        .dropna()
    )
    presence_df = (
        align_with_previous_snapshot(character_years, events)
        .groupBy("uploaded_at", "event_year", "character_id")
        .agg(
            bool_or("is_current").alias("now"),
            bool_or(~col("is_current")).alias("before"),
        )
    )
    in_current = col("now")
    in_previous = col("before")
    return (
        presence_df.groupBy("uploaded_at", "event_year")
        .agg(
            count_if(in_previous).alias("previous_count"),
            count_if(in_current).alias("current_count"),
            count_if(in_current & ~in_previous).alias("gained"),
            count_if(in_previous & ~in_current).alias("lost"),
        )
        .filter(col("gained") + col("lost") > 0)
    )


class YearlyEventCounts:
    """Event counts per character and year, maintained incrementally one snapshot at a time.

    * revisions: a per-snapshot change log with the dates and members of new or changed events. Only these
      events, usually a few percent of the total, are exploded by member and year.
    * standing: a checkpoint of all events, written every `compact_every` snapshots. Each snapshot is compared
      with the latest checkpoint plus subsequent revisions, so its cost doesn't grow with the history.
    * counts: the result. It is committed last, so its version marks the snapshot as applied.
    """

    def __init__(self, lake: Lake, compact_every: int = 8):
        def get_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(
                lake.spark, f"{lake.root}/history/character_years/{name}", schema
            )

        self._compact_every = compact_every
        self._revisions = get_table("revisions", _EVENT_SCHEMA)
        self._standing = get_table("standing", _EVENT_SCHEMA)
        self._counts = get_table(
            "counts", "character_id string, event_year int, distinct_events bigint"
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def catch_up(self, events: DataFrame) -> None:
        """Apply, oldest first, the snapshots of `events` that are newer than the last one applied."""
        last_applied = self._counts.latest_version()
        for snapshot in list_snapshots(events):
            if last_applied is None or snapshot > last_applied:
                self._apply(filter_snapshots(events, snapshot), snapshot, last_applied)
                last_applied = snapshot

    def _apply(
        self, events: DataFrame, snapshot: int, last_applied: int | None
    ) -> None:
        checkpoint_versions = self._standing.versions_up_to(last_applied)[-1:]
        delta_versions = [
            version
            for version in self._revisions.versions_up_to(last_applied)
            if [version] > checkpoint_versions
        ]
        stored_df = self._standing.read_versions(checkpoint_versions).union(
            self._revisions.read_versions(delta_versions)
        )

        revised_df = self._revisions.commit(
            _find_revised_events(events, stored_df), snapshot
        )
        superseded_keys = revised_df.select("id", col("replaces").alias("since"))
        superseded_df = null_safe_join(
            stored_df, superseded_keys, ["id", "since"], "left_semi"
        )
        if len(delta_versions) + 1 >= self._compact_every:
            combined_df = stored_df.union(revised_df)
            self._standing.commit(
                null_safe_join(
                    combined_df,
                    _get_latest_revisions(combined_df),
                    ["id", "since"],
                    "left_semi",
                ),
                snapshot,
            )
        counts = (
            self.read()
            .union(_compute_count_deltas(revised_df, 1))
            .union(_compute_count_deltas(superseded_df, -1))
            .groupBy("character_id", "event_year")
            .agg(F.sum("distinct_events").alias("distinct_events"))
        )
        self._counts.commit(counts.filter(col("distinct_events") > 0), snapshot)


def _get_latest_revisions(stored_df: DataFrame) -> DataFrame:
    return stored_df.groupBy("id").agg(
        F.max("since").alias("since"), max_by("checksum", "since").alias("known")
    )


def _find_revised_events(events: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of events whose checksum is new or changed, with the superseded snapshot in `replaces`."""
    row_hash = xxhash64("start_at", "end_at", "characters.character_id").cast(
        "decimal(20, 0)"
    )
    checksums = events.groupBy("id").agg(xxhash64(F.sum(row_hash)).alias("checksum"))
    comparison_df = checksums.join(
        _get_latest_revisions(stored_df).withColumnRenamed("since", "replaces"),
        "id",
        "left",
    )
    changed_df = null_safe_join(
        events, comparison_df.filter(~col("checksum").eqNullSafe(col("known"))), ["id"]
    )
    member_ids = array_distinct("characters.character_id").alias("member_ids")
    since = col("uploaded_at").alias("since")
    return changed_df.select(
        "id", "checksum", since, "replaces", "start_at", "end_at", member_ids
    )


def _compute_count_deltas(revisions: DataFrame, sign: int) -> DataFrame:
    """Return a count delta of `sign` for each distinct event, member and year in `revisions`."""
    entries = (
        with_dates(revisions)
        .withColumn("character_id", explode("member_ids"))
        .filter(has_member_id())
    )
    member_years = (
        explode_years(entries).select("id", "character_id", "event_year").distinct()
    )
    return member_years.select("character_id", "event_year", lit(sign))


def yearly_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each snapshot restates the published number of distinct characters per year."""
    return find_restated_years(tables.silver_events(spark, data_dir))


def incremental_character_years(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply new snapshots to the table of event counts per character and year, and return its rows."""
    counts = YearlyEventCounts(Lake.at(spark, root))
    counts.catch_up(tables.silver_events(spark, data_dir))
    return counts.read()

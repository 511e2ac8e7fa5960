"""Publish gold only for snapshots whose silver tables pass the data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from castlake.operators.snapshots import filter_snapshots, resolve_snapshots
from castlake.plans.lake import gold
from castlake.plans.quality.profiles import DEFAULT_TOLERANCES, Tolerances
from castlake.sources import tables
from castlake.sources.lake import Lake, Table
from castlake.sources.versioned import VersionedTable

_SERVED_METRICS = {
    "served_event_days": (gold.TOP_CHARACTER_TOTALS, "total_event_days"),
    "served_character_years": (gold.CHARACTERS_PER_YEAR, "distinct_characters"),
    "served_leader_events": (gold.TOP_CHARACTER_YEARS, "distinct_events"),
}


def find_first_failed_check(
    characters: DataFrame,
    events: DataFrame,
    snapshot: int,
    served_snapshot: int | None,
    tolerances: Tolerances,
) -> str | None:
    """Return the name of the first check that either silver table fails for `snapshot`, or None.

    The `lost_ids` check uses `served_snapshot` as its baseline.
    """
    is_candidate = col("uploaded_at") == snapshot

    def evaluate_checks(df: DataFrame, name_column: str) -> DataFrame:
        id_stats = (
            filter_snapshots(df, snapshot, served_snapshot)
            .groupBy("id")
            .agg(
                count_if(is_candidate).alias("rows"),
                count_if(is_candidate & (coalesce(name_column, lit("")) == "")).alias(
                    "unnamed"
                ),
                bool_or(~is_candidate).alias("was_served"),
            )
        )
        row_count = zeroifnull(F.sum("rows"))
        is_present = col("rows") > 0
        was_served = col("was_served")
        id_count, missing_id_count, served_id_count = (
            count(when(condition, col("id")))
            for condition in (is_present, ~is_present, was_served)
        )
        return id_stats.agg(
            (row_count == 0).alias("empty"),
            ((row_count - id_count) * 100 > row_count * tolerances.repeated).alias(
                "repeats"
            ),
            (F.sum("unnamed") * 100 > row_count * tolerances.unnamed).alias("unnamed"),
            (missing_id_count * 100 > served_id_count * tolerances.size_change).alias(
                "lost_ids"
            ),
        )

    checks = evaluate_checks(characters, "name").union(evaluate_checks(events, "title"))
    results = checks.collect()
    return next(
        (check for check in checks.columns if any(row[check] for row in results)), None
    )


class GoldPublisher:
    """Publishes the gold tables that readers get when they do not specify a snapshot.

    `offer` ends by committing a decision that records which snapshot to serve. That single write
    switches all three tables atomically, so a publish interrupted before it does not affect readers.
    """

    def __init__(self, lake: Lake, tolerances: Tolerances = DEFAULT_TOLERANCES):
        schema = (
            "uploaded_at bigint, published boolean, reason string, served_at bigint"
        )
        self._lake, self._tolerances = lake, tolerances
        self._decisions = VersionedTable(
            lake.spark, f"{lake.root}/history/publications", schema
        )

    def snapshot(self) -> int | None:
        latest_decision = self._decisions.read().first()
        return latest_decision and latest_decision.served_at

    def read(self) -> dict[Table, DataFrame]:
        """Return the three gold tables for the served snapshot. They are empty until a snapshot is published."""
        served_snapshot = self.snapshot()
        return {
            table: self._lake.read(
                table, [] if served_snapshot is None else [served_snapshot]
            )
            for table, _ in _SERVED_METRICS.values()
        }

    def offer(self, characters: DataFrame, events: DataFrame, snapshot: int) -> None:
        """Validate a snapshot and publish it if it passes. Skip it unless it is newer than the last one evaluated."""
        last_evaluated_snapshot = self._decisions.latest_version()
        if last_evaluated_snapshot is not None and snapshot <= last_evaluated_snapshot:
            return
        served_snapshot = self.snapshot()
        failed_check = find_first_failed_check(
            characters, events, snapshot, served_snapshot, self._tolerances
        )
        if failed_check is None:
            gold.build_gold(self._lake, [snapshot], characters, events)
        decision = (
            snapshot,
            failed_check is None,
            failed_check,
            served_snapshot if failed_check else snapshot,
        )
        row = struct(*map(lit, decision)).cast(f"struct<{self._decisions.schema}>")
        self._decisions.commit(
            self._lake.spark.range(1, numPartitions=1).select(inline(array(row))),
            snapshot,
        )

    def report(self) -> DataFrame:
        """Return every publish decision with metric totals for the tables served immediately after it."""
        report = self._decisions.read_versions(self._decisions.versions())
        published_snapshots = [
            row.uploaded_at for row in report.filter("published").collect()
        ]
        for metric, (table, column) in _SERVED_METRICS.items():
            snapshot_totals = (
                self._lake.read(table, published_snapshots)
                .groupBy("uploaded_at")
                .agg(F.sum(column))
                .toDF("served_at", metric)
            )
            total = when(col("served_at").isNotNull(), zeroifnull(metric)).alias(metric)
            report = report.join(snapshot_totals, "served_at", "left").select(
                *report.columns, total
            )
        return report


def publish_checked_gold(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Validate and publish one snapshot (each in order if None) and return all decisions with the served totals."""
    characters = tables.silver_characters(spark, data_dir)
    events = tables.silver_events(spark, data_dir)
    publisher = GoldPublisher(Lake.at(spark, root))
    for candidate_snapshot in resolve_snapshots(snapshot, characters, events):
        publisher.offer(characters, events, candidate_snapshot)
    return publisher.report()

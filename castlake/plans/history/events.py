"""Event change detection. Each event is compared with the last snapshot containing it, so a gap is not a change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc,
    col,
    collect_set,
    desc,
    expr,
    get,
    lag,
    last,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from castlake.operators.joins import null_safe_join
from castlake.plans.views import has_member_id, member_entries, get_spans_by_snapshot
from castlake.sources import tables
from castlake.sources.pages import INLINE_LIMIT


def detect_cast_changes(events: DataFrame) -> DataFrame:
    """Return the members who joined or left each event. The collected sets hold at most one entry per snapshot."""
    snapshots = sort_array(collect_set("uploaded_at"))
    event_snapshots = events.groupBy(col("id").alias("event_id")).agg(
        snapshots.alias("event_seen")
    )
    entries = member_entries(events).filter(has_member_id())
    member_snapshots = entries.groupBy("event_id", "character_id").agg(
        snapshots.alias("member_seen")
    )

    # Most members appear in every snapshot of their event, so filter them out before exploding.
    changed_members = null_safe_join(
        member_snapshots, event_snapshots, ["event_id"]
    ).filter(size("member_seen") < size("event_seen"))
    exploded_df = changed_members.select(
        "*", posexplode("event_seen").alias("position", "uploaded_at")
    )
    previous_at = get("event_seen", col("position") - 1)
    is_member = array_contains("member_seen", col("uploaded_at"))
    was_member = array_contains("member_seen", previous_at)
    return exploded_df.filter(is_member != was_member).select(
        "uploaded_at",
        "event_id",
        "character_id",
        when(is_member, "joined").otherwise("left").alias("change"),
        previous_at.alias("previous_at"),
    )


def detect_date_changes(events: DataFrame) -> DataFrame:
    """Return the events whose start or end date changed, with the old and new dates and the `kind` of change."""
    id_window = Window.partitionBy("id").orderBy("uploaded_at")
    lagged_df = get_spans_by_snapshot(events).select(
        "uploaded_at",
        col("id").alias("event_id"),
        lag("uploaded_at").over(id_window).alias("previous_at"),
        lag("first_day").over(id_window).alias("old_first_day"),
        lag("last_day").over(id_window).alias("old_last_day"),
        "first_day",
        "last_day",
    )
    first_day = col("first_day")
    old_first_day = col("old_first_day")
    change_type = (
        when(old_first_day.isNull() & first_day.isNotNull(), "dated")
        .when(old_first_day.isNotNull() & first_day.isNull(), "undated")
        .when(first_day != old_first_day, "moved")
        .when(col("last_day") > col("old_last_day"), "extended")
        .when(col("last_day") < col("old_last_day"), "shortened")
    )
    return lagged_df.withColumn("kind", change_type).dropna(
        subset=["previous_at", "kind"]
    )


def detect_truncated_casts(
    events: DataFrame, inline_limit: int = INLINE_LIMIT, tolerance: int = 2
) -> DataFrame:
    """Return the snapshots in which an event's cast appears truncated at `inline_limit`, with the `evidence`.

    A cast size equal to the limit is compared with the nearest different size before and after it. It is a `dip`
    if both are larger, otherwise a `drop` or a `jump` if one is larger by more than `tolerance`. Cast size is
    the number of list entries divided by the minimum count per member, which corrects for duplicate event rows.
    """
    candidate_ids = (
        events.filter(array_size("characters") >= inline_limit).select("id").distinct()
    )
    entries = member_entries(null_safe_join(events, candidate_ids, ["id"], "left_semi"))
    entry_counts = entries.groupBy(
        "uploaded_at", "event_id", "character_id", "character_name"
    ).count()
    cast_sizes = entry_counts.groupBy("uploaded_at", "event_id").agg(
        expr("sum(count) div min(count)").alias("members")
    )

    event_window = Window.partitionBy("event_id")
    non_limit_size = nullif("members", lit(inline_limit))
    excess_before, excess_after = (
        last(non_limit_size, ignorenulls=True).over(event_window.orderBy(order))
        - inline_limit
        for order in (asc("uploaded_at"), desc("uploaded_at"))
    )
    evidence = (
        when((excess_before > 0) & (excess_after > 0), "dip")
        .when(excess_before > tolerance, "drop")
        .when(excess_after > tolerance, "jump")
    )
    largest_cast = F.max(struct("members", "uploaded_at")).over(event_window)
    return (
        cast_sizes.withColumns(
            {
                "full_members": largest_cast["members"],
                "full_at": largest_cast["uploaded_at"],
                "evidence": evidence,
            }
        )
        .filter((col("members") == inline_limit) & col("evidence").isNotNull())
        .drop("members")
    )


def cast_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters who joined or left each event between snapshots."""
    return detect_cast_changes(tables.silver_events(spark, data_dir))


def event_date_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events moved, extended or shortened between snapshots. These changes restate the yearly metrics."""
    return detect_date_changes(tables.silver_events(spark, data_dir))


def truncated_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored casts truncated by missing overflow pages, and the latest snapshot with the largest cast.

    Only silver is read, so this also covers snapshots whose raw pages are no longer available.
    """
    return detect_truncated_casts(tables.silver_events(spark, data_dir))

"""Daily activity, computed from interval endpoints rather than by exploding each interval into days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, min_by, struct, when

from castlake.operators.intervals import (
    daily_changes,
    concurrency_steps,
    merge_intervals,
)
from castlake.operators.sequences import fill_gaps
from castlake.plans.views import (
    get_current_appearances,
    get_current_entries,
    get_current_spans,
)
from castlake.sources import tables


def compute_active_spans(events: DataFrame) -> DataFrame:
    """Return each member's spans of consecutive days with an event, and the idle days between spans."""
    return merge_intervals(
        get_current_appearances(events), ["character_id"]
    ).withColumnsRenamed(
        {
            "first_day": "span_start",
            "last_day": "span_end",
            "intervals": "events",
            "idle_days": "idle_days_before",
        }
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each member's peak concurrent event count, its first peak date, and its days in multiple events."""
    steps = concurrency_steps(get_current_appearances(events), ["character_id"])
    return steps.groupBy("character_id").agg(
        F.sum("started").alias("events"),
        F.max("running").alias("peak_events"),
        min_by("day", struct(-col("running"), "day")).alias("peak_date"),
        F.sum(when(col("running") > 1, col("days")).otherwise(0)).alias("crowded_days"),
    )


def build_daily_timeline(events: DataFrame) -> DataFrame:
    """Return daily counts of started events, running events, and distinct members of running events."""
    event_changes = daily_changes(get_current_spans(events)).withColumnRenamed(
        "change", "running"
    )
    # A member's merged spans never overlap, so the number of running spans equals the distinct member count.
    member_spans = merge_intervals(get_current_entries(events), ["character_id"])
    member_changes = daily_changes(member_spans).select(
        "day", col("change").alias("active_characters")
    )
    changes = event_changes.join(member_changes, "day", "left").fillna(0)

    # There is only one row per day at this point, so an unpartitioned window is cheap.
    day_window = Window.orderBy("day")
    timeline = fill_gaps(changes, "day").select(
        col("day").alias("calendar_date"),
        "started",
        *(
            F.sum(col_name).over(day_window).alias(col_name)
            for col_name in ("running", "active_characters")
        ),
        lead("day").over(day_window).alias("tomorrow"),
    )
    # Drop the final row, which falls on the day after the last event ends.
    return timeline.dropna(subset="tomorrow").drop("tomorrow")


def character_active_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each character's overlapping events into spans so that no day is counted twice."""
    return compute_active_spans(tables.silver_events(spark, data_dir))


def character_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's peak number of concurrent events and when it first occurs."""
    return compute_peak_concurrency(tables.silver_events(spark, data_dir))


def daily_running_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily timeline of running events and the distinct characters in them."""
    return build_daily_timeline(tables.silver_events(spark, data_dir))

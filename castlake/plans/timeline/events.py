"""Event reports based on start date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    element_at,
    grouping,
    lit,
    zeroifnull,
)

from castlake.functions.dates import parse_date_prefix, floor_year
from castlake.functions.numbers import lower_median
from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import ordered_scan
from castlake.plans.views import get_current_entries, current_rows, get_current_spans
from castlake.sources import tables


def build_calendar_rollup(events: DataFrame) -> DataFrame:
    """Roll up event counts, distinct member counts and durations by start year, by decade and overall."""

    def rollup_by_period(df: DataFrame, *aggregates: Column) -> DataFrame:
        year = F.year("first_day")
        level = element_at(
            lit(["year", "decade", "all"]),
            grouping("decade") + grouping("start_year") + 1,
        )
        grouped = df.withColumns(
            {"decade": floor_year(year), "start_year": year}
        ).rollup("decade", "start_year")
        return grouped.agg(level.alias("level"), *aggregates)

    duration_stats = rollup_by_period(
        get_current_spans(events).withColumn("days", datediff("last_day", "first_day")),
        count("*").alias("events"),
        F.sum("days").alias("total_days"),
        lower_median("days").cast("int").alias("median_days"),
    )
    member_counts = rollup_by_period(
        get_current_entries(events), count_distinct("character_id").alias("members")
    )
    join_keys = ["level", "decade", "start_year"]
    return null_safe_join(duration_stats, member_counts, join_keys, "left").select(
        *join_keys,
        "events",
        zeroifnull("members").alias("distinct_characters"),
        "total_days",
        "median_days"
    )


def find_reused_titles(events: DataFrame) -> DataFrame:
    """Return events that share a title, numbered by start date and linked to the previous occurrence."""
    event_titles = (
        current_rows(events)
        .groupBy(col("id").alias("event_id"))
        .agg(
            F.min("title").alias("title"),
            F.min(parse_date_prefix("start_at")).alias("start_date"),
        )
        .dropna()
    )
    # Titles are skewed: placeholders cover a large share of all events, too many for one window partition.
    occurrences = ordered_scan(
        event_titles,
        per=["title"],
        order=["start_date", "event_id"],
        running={"occurrence": lit(1)},
        overall={"bearers": lit(1)},
        previous={"previous_event_id": "event_id", "previous_start": "start_date"},
    )
    return (
        occurrences.filter(col("bearers") > 1)
        .withColumn("days_since_previous", datediff("start_date", "previous_start"))
        .drop("bearers", "previous_start")
    )


def event_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events by start year, by decade and overall."""
    return build_calendar_rollup(tables.silver_events(spark, data_dir))


def event_title_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events that share a title chronologically, to help distinguish revivals from duplicates."""
    return find_reused_titles(tables.silver_events(spark, data_dir))

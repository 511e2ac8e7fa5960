"""Character activity by calendar year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
)

from castlake.operators.ranking import top_k
from castlake.operators.sequences import fill_gaps
from castlake.plans.views import (
    explode_years,
    get_current_appearances,
    get_current_entries,
    get_current_spans,
)
from castlake.sources import tables


def _explode_span_years(spans: DataFrame) -> DataFrame:
    return explode_years(spans, "first_day", "last_day")


def _build_member_years(events: DataFrame) -> DataFrame:
    """Return one row per member and active `event_year`, with the member's active `years` and `debut_year`."""
    members = (
        _explode_span_years(get_current_entries(events))
        .groupBy("character_id")
        .agg(collect_set("event_year").alias("years"))
    )
    return members.select(
        "years",
        array_min("years").alias("debut_year"),
        explode("years").alias("event_year"),
    )


def get_top_members_per_year(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top `k` members by active event count, with their share of that year's events."""
    appearances = _explode_span_years(get_current_appearances(events))
    member_event_counts = appearances.groupBy("event_year", "character_id").agg(
        count("*").alias("events")
    )
    yearly_totals = (
        _explode_span_years(get_current_spans(events))
        .groupBy("event_year")
        .agg(count("*").alias("running"))
    )
    return (
        top_k(
            member_event_counts, k, [desc("events"), "character_id"], per=["event_year"]
        )
        .join(yearly_totals, "event_year")
        .select(
            "event_year",
            "place",
            "character_id",
            "events",
            (col("events") / col("running")).alias("share"),
        )
    )


def compute_yearly_turnover(events: DataFrame) -> DataFrame:
    """Count active members per year, split into new, continuing and returning, along with departures."""
    year = col("event_year")
    active = col("active")
    continuing = col("continuing")
    yearly_counts = (
        _build_member_years(events)
        .groupBy("event_year")
        .agg(
            count("*").alias("active"),
            count_if(year == col("debut_year")).alias("debuts"),
            count_if(array_contains("years", year - 1)).alias("continuing"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    previous_active = lag("active", default=0).over(Window.orderBy("event_year"))
    return fill_gaps(yearly_counts, "event_year").withColumns(
        {
            "comebacks": active - col("debuts") - continuing,
            "departed": previous_active - continuing,
        }
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the active member count and retention rate by debut year and years since debut."""
    years_since = (col("event_year") - col("debut_year")).alias("years_since")
    active_counts = (
        _build_member_years(events)
        .groupBy("debut_year", years_since)
        .agg(count("*").alias("active"))
    )
    # The whole cohort is active in its debut year, so the cohort size is its maximum active count.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("debut_year"))
    )
    return with_cohort_size.withColumn("retention", col("active") / col("cohort_size"))


def top_characters_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten characters by event count for each calendar year."""
    return get_top_members_per_year(tables.silver_events(spark, data_dir))


def yearly_cast_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and departed characters per year."""
    return compute_yearly_turnover(tables.silver_events(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report character retention for each debut-year cohort."""
    return compute_cohort_retention(tables.silver_events(spark, data_dir))

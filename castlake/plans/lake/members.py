"""Member-level tables underlying gold, covering all characters rather than only the top ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, collect_set, flatten, sort_array

from castlake.functions.dates import years_spanned
from castlake.plans.views import member_entries
from castlake.sources import tables


def build_member_profiles(events: DataFrame) -> DataFrame:
    """Aggregate active years, total event days and event ids by snapshot, member id and name.

    Partial aggregation reduces each member to one row per input partition before the shuffle.
    `event_ids` grows with the member's event count; Spark prunes it if it is not selected.
    """
    # The set of distinct year ranges is bounded, whereas a list would grow by one range per entry.
    year_ranges = collect_set(years_spanned("start_date", "end_date"))
    return (
        member_entries(events)
        .groupBy("character_id", "character_name", "uploaded_at")
        .agg(
            sort_array(array_distinct(flatten(year_ranges))).alias("event_years"),
            F.sum("event_days").alias("total_event_days"),
            sort_array(collect_set("event_id")).alias("event_ids"),
        )
        .select(
            "uploaded_at",
            "character_id",
            "character_name",
            "event_years",
            "total_event_days",
            "event_ids",
        )
    )


def event_member_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and member entry, with parsed dates and the event duration in days."""
    return member_entries(tables.silver_events(spark, data_dir))


def character_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's active years, total event days and event ids per snapshot."""
    return build_member_profiles(tables.silver_events(spark, data_dir))

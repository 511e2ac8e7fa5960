"""Shared views over the silver tables.

Silver keeps all fetched rows, including duplicates. The *current* views resolve each event to its
rows in the latest snapshot that contains it, so an event missed by one fetch is not dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from castlake.functions.dates import parse_date_prefix, years_spanned
from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import max_row_per_group
from castlake.sources.catalogue import COUNT_COLUMNS

# Listed in tie-breaking order for deduplicating a character's rows.
CHARACTER_VALUE_COLUMNS = (*COUNT_COLUMNS, "name", "description")


def with_dates(events: DataFrame) -> DataFrame:
    """Add `start_date`, `end_date` and `event_days`, which is negative for a reversed interval."""
    with_parsed_dates = events.withColumns(
        {
            "start_date": parse_date_prefix("start_at"),
            "end_date": parse_date_prefix("end_at"),
        }
    )
    return with_parsed_dates.withColumn(
        "event_days", datediff("end_date", "start_date")
    )


def member_entries(events: DataFrame) -> DataFrame:
    """Explode member lists to one row per entry, keeping duplicates and adding the event's parsed dates."""
    # A standalone explode lets Spark prune the nested member fields that a job does not use.
    entries = with_dates(events).withColumn("member", explode("characters"))
    return entries.select(
        "uploaded_at",
        col("id").alias("event_id"),
        "member.character_id",
        "member.character_name",
        "start_date",
        "end_date",
        "event_days",
    )


def explode_years(
    df: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    overall: bool = False,
) -> DataFrame:
    """Explode each row to one row per `event_year` that its interval overlaps, dropping undated rows.

    With `overall`, every row, dated or not, also appears once with a null year, as in a rollup.
    """
    years = years_spanned(start_col, end_col)
    if overall:
        years = array_append(coalesce(years, array()), lit(None).cast("int"))
    return df.withColumn("event_year", explode(years))


def has_member_id() -> Column:
    """Check that an id was extracted from the entry's link, i.e. `character_id` is neither null nor empty."""
    return col("character_id") != ""


def deduplicate_characters(characters: DataFrame) -> DataFrame:
    """Keep one row per snapshot and id, preferring the highest values because counts usually increase."""
    return max_row_per_group(characters, ["id", "uploaded_at"], CHARACTER_VALUE_COLUMNS)


def get_comic_counts(characters: DataFrame) -> DataFrame:
    """Return the maximum `comics_available` per snapshot and id as `comics`, excluding ids with no count."""
    non_null_counts = characters.filter(col("comics_available").isNotNull())
    return non_null_counts.groupBy("uploaded_at", "id").agg(
        F.max("comics_available").alias("comics")
    )


def span_bound_aggregates() -> list[Column]:
    """Return `first_day` and `last_day` aggregates over `with_dates` output; null if no row has both dates."""
    has_both_dates = col("event_days").isNotNull()
    return [
        F.min(when(has_both_dates, least("start_date", "end_date"))).alias("first_day"),
        F.max(when(has_both_dates, greatest("start_date", "end_date"))).alias(
            "last_day"
        ),
    ]


def get_spans_by_snapshot(events: DataFrame) -> DataFrame:
    """Return `first_day` and `last_day` per event `id` and snapshot."""
    return with_dates(events).groupBy("id", "uploaded_at").agg(*span_bound_aggregates())


def current_rows(events: DataFrame) -> DataFrame:
    """Return each event's rows from the latest snapshot that contains it."""
    latest_snapshots = events.groupBy("id").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    return null_safe_join(events, latest_snapshots, ["id", "uploaded_at"], "left_semi")


def get_current_casts(events: DataFrame) -> DataFrame:
    """Return the distinct (`event_id`, `character_id`) pairs of current events, including undated events."""
    return _explode_members_with_id(current_rows(events)).distinct()


def get_current_spans(events: DataFrame) -> DataFrame:
    """Return `event_id`, `first_day` and `last_day` for each current event that has a row with both dates."""
    return _get_latest_spans(events).select(
        col("id").alias("event_id"), "first_day", "last_day"
    )


def get_current_entries(events: DataFrame) -> DataFrame:
    """Return `get_current_appearances` without deduplication, saving a shuffle when duplicates don't matter."""
    dated_events = null_safe_join(
        events, _get_latest_spans(events), ["id", "uploaded_at"]
    )
    return _explode_members_with_id(dated_events, "first_day", "last_day")


def get_current_appearances(events: DataFrame) -> DataFrame:
    """Return the `get_current_casts` pairs for dated events, with the event's `first_day` and `last_day`."""
    return get_current_entries(events).distinct()


def _get_latest_spans(events: DataFrame) -> DataFrame:
    latest_bounds = [
        max_by(column, "uploaded_at").alias(column)
        for column in ("first_day", "last_day")
    ]
    latest_spans = (
        get_spans_by_snapshot(events)
        .groupBy("id")
        .agg(F.max("uploaded_at").alias("uploaded_at"), *latest_bounds)
    )
    return latest_spans.filter(col("first_day").isNotNull())


def _explode_members_with_id(events: DataFrame, *event_columns: str) -> DataFrame:
    member_id = explode("characters.character_id").alias("character_id")
    return events.select(col("id").alias("event_id"), member_id, *event_columns).filter(
        has_member_id()
    )

"""Gold layer: three small aggregate tables per snapshot.

* q1: the top ten characters by comic count, with their counts and total event days.
* q2: the number of distinct characters appearing in an event, per calendar year.
* q3: the number of distinct events per top character and calendar year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    desc_nulls_last,
    when,
    zeroifnull,
)

from castlake.functions.text import id_to_string
from castlake.operators.ranking import top_k
from castlake.operators.snapshots import filter_snapshots, resolve_snapshots
from castlake.plans.views import explode_years, has_member_id, member_entries
from castlake.session import run_concurrently
from castlake.sources import tables
from castlake.sources.catalogue import COUNT_COLUMNS, COUNTS_SCHEMA
from castlake.sources.lake import Lake, Table
from castlake.sources.scratch import materialize

DEFAULT_TOP_K = 10

TOP_CHARACTER_TOTALS = Table(
    "gold",
    f"uploaded_at bigint, character_name string, character_id string, {COUNTS_SCHEMA}, total_event_days bigint",
    "q1",
)
CHARACTERS_PER_YEAR = Table(
    "gold", "uploaded_at bigint, event_year int, distinct_characters bigint", "q2"
)
TOP_CHARACTER_YEARS = Table(
    "gold",
    "uploaded_at bigint, character_name string, event_year int, distinct_events bigint",
    "q3",
)


def get_top_characters(
    characters: DataFrame, k: int = DEFAULT_TOP_K, metric: str = "comics_available"
) -> DataFrame:
    """Return the top `k` character rows by `metric` for each snapshot, breaking ties by lowest id.

    Duplicate rows are ranked separately. The remaining count columns break ties between rows
    with the same id, so the result is deterministic across evaluations.
    """
    tiebreakers = [
        desc_nulls_last(column) for column in COUNT_COLUMNS if column != metric
    ]
    sort_order = [desc_nulls_last(metric), asc_nulls_last("id"), *tiebreakers]
    return top_k(
        characters.select("uploaded_at", "id", "name", *COUNT_COLUMNS),
        k,
        sort_order,
        per=["uploaded_at"],
    )


def get_top_character_entries(top: DataFrame, events: DataFrame) -> DataFrame:
    """Return the member entries of the top characters, broadcasting their ids (only `k` per snapshot)."""
    top_ids = top.select("uploaded_at", id_to_string("id").alias("character_id"))
    return member_entries(events).join(
        broadcast(top_ids), ["uploaded_at", "character_id"], "left_semi"
    )


def aggregate_top_character_activity(top: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the q1 and q3 metrics in a single pass over the events.

    Rows with a `character_id` hold `total_event_days` per id and name across all years. Rows with
    an empty `character_id` hold `distinct_events` per name and `event_year`.
    """
    is_total_row = col("event_year").isNull()
    # Use sentinel values for unused grouping keys, because Spark's fast hash map does not support null keys.
    entries = explode_years(
        get_top_character_entries(top, events), overall=True
    ).withColumns(
        {
            "character_id": when(is_total_row, col("character_id")).otherwise(""),
            "event_year": zeroifnull("event_year"),
            "event_id": when(is_total_row, 0).otherwise(col("event_id")),
        }
    )
    return entries.groupBy(
        "uploaded_at", "character_id", "character_name", "event_year"
    ).agg(
        F.sum("event_days").alias("total_event_days"),
        count_distinct("event_id").alias("distinct_events"),
    )


def build_top_character_totals(top: DataFrame, activity: DataFrame) -> DataFrame:
    """Build q1 from `aggregate_top_character_activity`: one row per top character and name used in events.

    Name and id come from the member entries, so both are null for a top character with no events.
    """
    event_days = activity.filter(has_member_id()).withColumn(
        "id", col("character_id").try_cast("bigint")
    )
    return top.join(event_days, ["uploaded_at", "id"], "left").select(
        "uploaded_at",
        "character_name",
        "character_id",
        *COUNT_COLUMNS,
        "total_event_days",
    )


def characters_per_year(events: DataFrame) -> DataFrame:
    """Build q2. Ids are compared as exact strings: an empty id counts as a character, but null does not."""
    return (
        explode_years(member_entries(events))
        .groupBy("uploaded_at", "event_year")
        .agg(count_distinct("character_id").alias("distinct_characters"))
    )


def build_top_character_years(activity: DataFrame) -> DataFrame:
    """Build q3 from `aggregate_top_character_activity`.

    Rows are keyed by name, so characters sharing a name are merged and a renamed character is split.
    """
    return activity.filter(~has_member_id()).select(
        "uploaded_at", "character_name", "event_year", "distinct_events"
    )


def build_gold(
    lake: Lake, snapshots: Sequence[int], characters: DataFrame, events: DataFrame
) -> None:
    """Overwrite the three gold tables for the given snapshots, reading only those snapshots' silver rows."""
    top = materialize(get_top_characters(filter_snapshots(characters, *snapshots)))
    events = filter_snapshots(events, *snapshots)
    activity = materialize(aggregate_top_character_activity(top, events))
    summaries = {
        TOP_CHARACTER_TOTALS: build_top_character_totals(top, activity),
        CHARACTERS_PER_YEAR: characters_per_year(events),
        TOP_CHARACTER_YEARS: build_top_character_years(activity),
    }
    run_concurrently(
        lake.spark,
        lambda table: lake.write_summary(table, snapshots, summaries[table]),
        summaries,
    )


def build_gold_from_inputs(
    lake: Lake, data_dir: str, snapshot: int | None
) -> list[int]:
    """Build gold from the silver input tables for one snapshot (all if None) and return the snapshots built."""
    characters = tables.silver_characters(lake.spark, data_dir)
    events = tables.silver_events(lake.spark, data_dir)
    snapshots = resolve_snapshots(snapshot, characters, events)
    build_gold(lake, snapshots, characters, events)
    return snapshots


def gold_analysis_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Build all three gold tables and return the stored q1 (top characters with their total event days)."""
    lake = Lake.at(spark, root)
    return lake.read(
        TOP_CHARACTER_TOTALS, build_gold_from_inputs(lake, data_dir, snapshot)
    )


def gold_characters_per_year(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Build only q2 (distinct characters per year) and return the stored rows."""
    lake = Lake.at(spark, root)
    events = tables.silver_events(spark, data_dir)
    snapshots = resolve_snapshots(snapshot, events)
    lake.write_summary(
        CHARACTERS_PER_YEAR,
        snapshots,
        characters_per_year(filter_snapshots(events, *snapshots)),
    )
    return lake.read(CHARACTERS_PER_YEAR, snapshots)


def gold_events_per_character_year(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Build only q3 (distinct events per top character and year) and return the stored rows."""
    lake = Lake.at(spark, root)
    events = tables.silver_events(spark, data_dir)
    snapshots = resolve_snapshots(snapshot, events)
    top = get_top_characters(
        filter_snapshots(tables.silver_characters(spark, data_dir), *snapshots)
    )
    lake.write_summary(
        TOP_CHARACTER_YEARS,
        snapshots,
        build_top_character_years(
            aggregate_top_character_activity(top, filter_snapshots(events, *snapshots))
        ),
    )
    return lake.read(TOP_CHARACTER_YEARS, snapshots)

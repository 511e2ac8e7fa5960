"""Silver layer: one flat, typed row per fetched record.

No cleaning is done here. Duplicate records are kept, and a page with malformed JSON yields no
rows instead of an error; the `fetch` and `quality` jobs report on both.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from castlake.functions.json import nullable_struct
from castlake.functions.text import resource_id
from castlake.operators.joins import null_safe_join
from castlake.plans.lake.ingest import land
from castlake.session import run_concurrently
from castlake.sources import landing, pages
from castlake.sources.catalogue import CHARACTERS, EVENTS, OVERFLOW
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake
from castlake.sources.pages import COUNTED_LISTS, INTEGER, TEXT

# Entry points default to a fixed run date so that reruns are reproducible.
DEFAULT_RUN_DATE = date(2024, 5, 1)

CHARACTER_RECORD = nullable_struct(
    id=INTEGER, name=TEXT, description=TEXT, **COUNTED_LISTS
)
INLINE_CAST = nullable_struct(
    items=ArrayType(nullable_struct(name=TEXT, resourceURI=TEXT))
)
EVENT_RECORD = nullable_struct(
    id=INTEGER,
    title=TEXT,
    description=TEXT,
    start=TEXT,
    end=TEXT,
    characters=INLINE_CAST,
)
MEMBER_RECORD = nullable_struct(id=INTEGER, name=TEXT)


def inline_member(item: Column) -> Column:
    """Build a member struct from an item in an event's inline list, extracting the id from its resource URI."""
    return _build_member_struct(
        item["name"], resource_id(item["resourceURI"], "characters")
    )


def overflow_member(record: Column) -> Column:
    """Build a member struct from a character record on an overflow page."""
    return _build_member_struct(record["name"], record["id"].cast("string"))


def _build_member_struct(name: Column, character_id: Column) -> Column:
    return struct(name.alias("character_name"), character_id.alias("character_id"))


def flatten_characters(character_pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per character record, keeping the source page and position."""
    return pages.records(character_pages, CHARACTER_RECORD).select(
        "uploaded_at",
        "file_name",
        "position",
        "id",
        "name",
        "description",
        *pages.available_count_columns()
    )


def build_member_lists(
    event_records: DataFrame, overflow_pages: DataFrame
) -> DataFrame:
    """Build the sorted member list for each event that has at least one inline member.

    An event record lists at most 20 members inline. The full cast of a larger event is on overflow
    pages, which take precedence over the inline members. Members are shuffled as one array per
    record or page rather than as exploded rows.
    """
    inline_members = event_records.select(
        "uploaded_at",
        "id",
        transform("characters.items", inline_member).alias("inline"),
    )
    overflow_members = pages.parse_pages(overflow_pages, MEMBER_RECORD).select(
        "uploaded_at",
        pages.extract_overflow_event_id().alias("id"),
        transform("response.data.results", overflow_member).alias("overflow"),
    )
    members_by_event = (
        inline_members.unionByName(overflow_members, allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .groupBy("id", "uploaded_at")
        .agg(
            *(
                flatten(collect_list(source)).alias(source)
                for source in ("inline", "overflow")
            )
        )
    )
    full_member_list = when(size("overflow") > 0, col("overflow")).otherwise(
        col("inline")
    )
    return members_by_event.filter(size("inline") > 0).select(
        "uploaded_at", "id", sort_array(full_member_list).alias("characters")
    )


def attach_members(event_records: DataFrame, overflow_pages: DataFrame) -> DataFrame:
    """Join each event record to its member list, which is null for events with no members."""
    event_attributes = event_records.drop("characters").withColumnsRenamed(
        {"start": "start_at", "end": "end_at"}
    )
    events_with_members = null_safe_join(
        event_attributes,
        build_member_lists(event_records, overflow_pages),
        ["id", "uploaded_at"],
        "left",
    )
    return events_with_members.select(
        "uploaded_at", "id", "title", "description", "characters", "start_at", "end_at"
    )


def build_characters(lake: Lake, snapshot: int, run_date: date) -> None:
    """Overwrite one snapshot of silver characters with the records from its landed pages."""
    characters = flatten_characters(
        landing.read_pages(lake, CHARACTERS, snapshot)
    ).drop("file_name", "position")
    lake.write(
        SILVER_CHARACTERS, snapshot, characters.withColumn("run_date", lit(run_date))
    )


def build_events(lake: Lake, snapshot: int, run_date: date) -> None:
    """Overwrite one snapshot of silver events with the records from its landed pages."""
    event_pages = landing.read_pages(lake, EVENTS, snapshot).select(
        "uploaded_at", "body"
    )
    # Cache the records to avoid parsing twice: they feed both the event rows and the member lists.
    event_records = pages.records(event_pages, EVENT_RECORD).persist()
    try:
        # Populate the cache eagerly. Otherwise both consumers race to fill it and two executors parse the same pages.
        event_records.select("id").write.format("noop").mode("overwrite").save()
        events = attach_members(
            event_records, landing.read_pages(lake, OVERFLOW, snapshot)
        )
        lake.write(
            SILVER_EVENTS, snapshot, events.withColumn("run_date", lit(run_date))
        )
    finally:
        event_records.unpersist()


def silver_characters_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest the character pages, flatten their records into silver characters, and return the stored rows."""
    lake = Lake.at(spark, root)
    snapshots = land(lake, data_dir, CHARACTERS, snapshot=snapshot)
    run_concurrently(
        spark, partial(build_characters, lake, run_date=run_date), snapshots
    )
    return lake.read(SILVER_CHARACTERS, snapshots)


def silver_events_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest the event and overflow pages, build silver events with full member lists, and return the stored rows."""
    lake = Lake.at(spark, root)
    snapshots = land(lake, data_dir, EVENTS, OVERFLOW, snapshot=snapshot)
    run_concurrently(spark, partial(build_events, lake, run_date=run_date), snapshots)
    return lake.read(SILVER_EVENTS, snapshots)

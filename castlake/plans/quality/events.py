"""Date validation and deduplication for event rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from castlake.functions.dates import utc_date
from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import max_row_per_group
from castlake.plans.views import has_member_id, member_entries, with_dates
from castlake.session import run_concurrently
from castlake.sources import tables
from castlake.sources.catalogue import EVENT_SCHEMA, SILVER_EVENT_SCHEMA
from castlake.sources.lake import Lake, Table
from castlake.sources.scratch import materialize

REJECTED_EVENTS = Table("quarantine/events", f"{SILVER_EVENT_SCHEMA}, problem string")
ACCEPTED_EVENTS = Table(
    "silver/dated_events",
    f"{SILVER_EVENT_SCHEMA}, start_date date, end_date date, problem string",
)
UNIQUE_EVENTS = Table(
    "silver/unique_events", f"uploaded_at bigint, {EVENT_SCHEMA}, copies bigint"
)

_EVENT_KEY = ["id", "uploaded_at"]
# Listed in order of precedence for choosing between an event's duplicate rows.
_EVENT_TEXT_COLUMNS = ["end_at", "start_at", "title", "description"]


def flag_date_problems(events: DataFrame) -> DataFrame:
    """Add parsed dates, the first date `problem` found (if any), and a `rejected` flag.

    A future end date is only a warning, because the catalogue lists upcoming events.
    """
    is_start_malformed = col("start_at").isNotNull() & col("start_date").isNull()
    is_end_malformed = col("end_at").isNotNull() & col("end_date").isNull()
    problem = (
        when(is_start_malformed | is_end_malformed, "malformed")
        .when(col("event_days").isNull(), "missing")
        .when(col("event_days") < 0, "reversed")
        .when(col("end_date") > utc_date(col("uploaded_at")), "future")
    )
    is_rejected = coalesce(col("event_days") < 0, lit(True))
    return (
        with_dates(events)
        .withColumns({"problem": problem, "rejected": is_rejected})
        .drop("event_days")
    )


def validate_dates(lake: Lake, events: DataFrame) -> DataFrame:
    """Write events to the accepted or quarantine table, and return the rows with a date problem."""
    flagged = flag_date_problems(events)
    outputs = {
        ACCEPTED_EVENTS: flagged.filter("not rejected").drop("rejected"),
        REJECTED_EVENTS: flagged.filter("rejected").drop(
            "rejected", "start_date", "end_date"
        ),
    }
    run_concurrently(
        lake.spark,
        lambda table: lake.write_snapshots(table, outputs[table], derived_from=events),
        outputs,
    )
    return flagged.dropna(subset="problem").select(
        "uploaded_at", "id", "start_at", "end_at", "problem", "rejected"
    )


def unique_events(events: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and id, keeping the latest-ending row's text and the distinct members of all rows.

    Duplicates are identified first using only the key columns. As long as there are few of them,
    the wide rows of all other events are cleaned without a shuffle.
    """
    duplicate_keys = materialize(
        events.groupBy(*_EVENT_KEY).count().filter(col("count") > 1).select(*_EVENT_KEY)
    )
    non_duplicates = null_safe_join(
        events, duplicate_keys, _EVENT_KEY, "left_anti"
    ).withColumn("copies", lit(1))
    merged = _merge_duplicates(
        null_safe_join(events, duplicate_keys, _EVENT_KEY, "left_semi")
    )
    deduplicated = merged.union(non_duplicates.select(*merged.columns)).withColumn(
        "members", sort_array("characters")
    )

    # Sorting makes duplicate members adjacent; array_distinct would compare every pair of structs.
    distinct_members = F.filter(
        "members",
        lambda member, index: (index == 0)
        | ~member.eqNullSafe(get("members", index - 1)),
    )
    characters = when(array_size("members") > 0, distinct_members).alias("characters")
    return deduplicated.select(
        "uploaded_at",
        "id",
        "title",
        "description",
        characters,
        "start_at",
        "end_at",
        "copies",
    )


def deduplicate_events(
    lake: Lake, events: DataFrame, snapshot: int | None = None
) -> DataFrame:
    """Write deduplicated events for `snapshot` (default: all snapshots in `events`) and return the stored rows."""
    return lake.replace(UNIQUE_EVENTS, unique_events(events), snapshot)


def _merge_duplicates(events: DataFrame) -> DataFrame:
    """Merge each event's rows into one. Members are aggregated separately to avoid copying the text per member."""
    text_fields = max_row_per_group(
        events, _EVENT_KEY, _EVENT_TEXT_COLUMNS, count("*").alias("copies")
    )
    members = (
        events.select(*_EVENT_KEY, inline("characters"))
        .groupBy(*_EVENT_KEY)
        .agg(collect_set(struct("character_name", "character_id")).alias("characters"))
    )
    return text_fields.join(members, _EVENT_KEY, "left")


def compute_event_days_inflation(events: DataFrame) -> DataFrame:
    """Compare event days as counted in gold with the deduplicated total, for members with duplicate entries."""
    entries = member_entries(events).filter(
        has_member_id() & col("event_days").isNotNull()
    )
    per_event = entries.groupBy("uploaded_at", "character_id", "event_id").agg(
        F.sum("event_days").alias("counted"),
        F.max("event_days").alias("once"),
        count("*").alias("entries"),
    )
    per_member = per_event.groupBy("uploaded_at", "character_id").agg(
        F.sum("counted").alias("counted_days"),
        F.sum("once").alias("true_days"),
        F.sum(col("entries") - 1).alias("extra_entries"),
    )
    return per_member.filter(col("extra_entries") > 0)


def event_date_validation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Quarantine events with an invalid date range, and report every date problem."""
    return validate_dates(
        Lake.at(spark, root), tables.silver_events(spark, data_dir, snapshot=snapshot)
    )


def dedup_silver_events(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Write silver events with one row per event and no duplicate members, and return the table."""
    return deduplicate_events(
        Lake.at(spark, root),
        tables.silver_events(spark, data_dir, snapshot=snapshot),
        snapshot,
    )


def event_days_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate events and members distort each character's total event days."""
    return compute_event_days_inflation(tables.silver_events(spark, data_dir))

"""Silver event casts as a normalized table with one row per member.

Silver events store each cast in a single row, which Spark limits to 2 GB. This table follows the same
rules but never collects a cast into one array, so it scales to events of any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    explode_outer,
    inline,
    struct,
    transform,
    when,
)

from castlake.functions.json import nullable_struct
from castlake.operators.joins import null_safe_join
from castlake.plans.lake.silver import INLINE_CAST, inline_member, overflow_member
from castlake.sources import tables
from castlake.sources.catalogue import EVENTS, MEMBER_TYPE, OVERFLOW
from castlake.sources.lake import Lake, Table
from castlake.sources.pages import (
    INTEGER,
    TEXT,
    matches_name_pattern,
    in_dataset,
    extract_overflow_event_id,
    records,
)
from castlake.sources.scratch import materialize

ENTRY_SCHEMA = (
    f"uploaded_at bigint, event_id bigint, source string, member {MEMBER_TYPE}"
)
MEMBER_COUNT_SCHEMA = "uploaded_at bigint, event_id bigint, listed boolean, inline bigint, overflow bigint"
CAST_MEMBERS = Table(
    "silver/cast_members",
    "uploaded_at bigint, event_id bigint, character_name string, character_id string",
)

_EVENT_KEY = ["uploaded_at", "event_id"]
_EVENT_OR_MEMBER_RECORD = nullable_struct(id=INTEGER, name=TEXT, characters=INLINE_CAST)


def choose_cast_source(has_inline: Column, has_overflow: Column) -> Column:
    """Choose the source of an event's members. Overflow pages are used only if it also has inline members."""
    return when(~has_inline, "none").when(has_overflow, "overflow").otherwise("inline")


def extract_cast_lists(pages: DataFrame) -> DataFrame:
    """Extract the `members` array and its `source` from each record on event and overflow pages.

    Each array comes from a single record, so its size is bounded by the page size.
    """
    is_event = in_dataset(EVENTS)
    inline_members = transform("characters.items", inline_member)
    overflow_members = array(overflow_member(struct("id", "name")))
    cast_lists = records(pages, _EVENT_OR_MEMBER_RECORD).select(
        "uploaded_at",
        when(is_event, col("id"))
        .otherwise(extract_overflow_event_id())
        .alias("event_id"),
        when(is_event, "inline").otherwise("overflow").alias("source"),
        when(is_event, inline_members).otherwise(overflow_members).alias("members"),
    )
    return cast_lists.filter(col("event_id").isNotNull())


def explode_cast_entries(cast_lists: DataFrame) -> DataFrame:
    """Explode the output of `extract_cast_lists` into one row per `member`, with its `source`.

    An event without members produces one row with a null member, which records that the event is listed.
    """
    return cast_lists.select(
        *_EVENT_KEY, "source", explode_outer("members").alias("member")
    )


def to_member_counts(entries: DataFrame) -> DataFrame:
    """Map each entry to its contribution to the event's member counts."""
    is_inline = col("source") == "inline"
    return entries.select(
        *_EVENT_KEY,
        is_inline.alias("listed"),
        (is_inline & col("member").isNotNull()).cast("bigint").alias("inline"),
        (~is_inline).cast("bigint").alias("overflow"),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate partial counts per event into a `listed` flag and `inline` and `overflow` member totals."""
    sums = [F.sum(source).alias(source) for source in ("inline", "overflow")]
    return tallies.groupBy(*_EVENT_KEY).agg(bool_or("listed").alias("listed"), *sums)


def resolve_cast_sources(tallies: DataFrame) -> DataFrame:
    """Return the member `source` and member count for each listed event."""
    source = choose_cast_source(col("inline") > 0, col("overflow") > 0)
    member_count = when(source == "overflow", col("overflow")).otherwise(col("inline"))
    return tallies.filter("listed").select(
        *_EVENT_KEY, source.alias("source"), member_count.alias("member_count")
    )


def select_effective_members(cast_lists: DataFrame, tallies: DataFrame) -> DataFrame:
    """Return one row per member, using only the lists from each event's resolved source."""
    non_empty_lists = cast_lists.filter(array_size("members") > 0)
    selected_lists = null_safe_join(
        non_empty_lists,
        resolve_cast_sources(tallies),
        ["event_id", "uploaded_at", "source"],
        "left_semi",
    )
    return selected_lists.select(*_EVENT_KEY, inline("members"))


def silver_cast_members(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Write one row per event member directly from the raw pages, to support casts too large for one array."""
    pages = tables.pages(spark, data_dir, EVENTS, OVERFLOW, snapshot=snapshot)
    cast_lists = materialize(
        extract_cast_lists(
            pages.filter(in_dataset(OVERFLOW) | matches_name_pattern(EVENTS))
        )
    )
    members = select_effective_members(
        cast_lists, merge_tallies(to_member_counts(explode_cast_entries(cast_lists)))
    )
    return Lake.at(spark, root).replace(
        CAST_MEMBERS, members, snapshot, derived_from=cast_lists
    )

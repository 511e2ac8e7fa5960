"""Approximate distinct counts, quantiles and frequent members, each with a documented error bound."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from castlake.functions.dates import floor_year
from castlake.plans.views import (
    explode_years,
    has_member_id,
    member_entries,
    with_dates,
)
from castlake.sources import tables
from castlake.sources.lake import Lake, Table

YEAR_SKETCHES = Table(
    "summaries/characters_per_year", "uploaded_at bigint, event_year int, sketch binary"
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_year_sketches(events_df: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of member IDs per snapshot and year. The default gives a 0.8% standard error."""
    entries_df = explode_years(
        member_entries(events_df).filter(col("character_id").isNotNull())
    )
    # Hash the IDs first: the sketch ignores empty strings, but an empty ID counts as a character.
    sketch = hll_sketch_agg(xxhash64("character_id"), log_buckets)
    return entries_df.groupBy("uploaded_at", "event_year").agg(sketch.alias("sketch"))


def estimate_active_characters(sketches_df: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct characters per year, per decade and overall."""
    period_rollup = sketches_df.withColumn(
        "decade", floor_year(col("event_year"))
    ).rollup("decade", "event_year")
    estimates_df = period_rollup.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )
    level = (
        when(col("decade").isNull(), "all")
        .when(col("event_year").isNull(), "decade")
        .otherwise("year")
    )
    return estimates_df.select(
        level.alias("level"),
        coalesce("event_year", "decade").alias("period_start"),
        "estimate",
    )


def estimate_length_quantiles(events_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate event duration quantiles per snapshot and decade, with rank error at most events / `accuracy`."""
    dated_df = with_dates(events_df).filter(col("event_days").isNotNull())
    summary_df = dated_df.groupBy(
        "uploaded_at", floor_year(year("start_date")).alias("decade")
    ).agg(
        count("*").alias("events"),
        percentile_approx("event_days", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary_df.select("uploaded_at", "decade", "events", *quantile_cols)


def estimate_frequent_members(
    events_df: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return every member that accounts for at least `min_share` of a snapshot's entries.

    Estimates are accurate to within `max_error` as a fraction of all entries, so no member below
    `min_share - 2 * max_error` is reported.
    """
    cutoff = min_share - max_error
    # The sketch's error is at most 3.5 * entries / `max_tracked`. At most `max_reported` members
    # can have a true share of `cutoff - max_error` or more, so that limit drops no qualifying member.
    max_tracked = math.ceil(3.5 / max_error)
    max_reported = math.ceil(1 / (cutoff - max_error))
    top_members = expr(f"approx_top_k(character_id, {max_reported}, {max_tracked})")
    entries_df = member_entries(events_df).filter(has_member_id())
    summary_df = entries_df.groupBy("uploaded_at").agg(
        count("*").alias("total_entries"), top_members.alias("top")
    )
    members_df = summary_df.select(
        "uploaded_at", inline("top").alias("character_id", "estimate"), "total_entries"
    )
    return members_df.filter(col("estimate") >= col("total_entries") * cutoff)


def approx_active_characters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a sketch per snapshot and year, then use the sketches to estimate distinct characters per period."""
    lake = Lake.at(spark, root)
    lake.write_snapshots(
        YEAR_SKETCHES, build_year_sketches(tables.silver_events(spark, data_dir))
    )
    return estimate_active_characters(lake.read(YEAR_SKETCHES))


def approx_event_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 event durations for each snapshot and decade."""
    return estimate_length_quantiles(tables.silver_events(spark, data_dir))


def approx_frequent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which characters account for at least 0.5% of each snapshot's member list entries."""
    return estimate_frequent_members(tables.silver_events(spark, data_dir))

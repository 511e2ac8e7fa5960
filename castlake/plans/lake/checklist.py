"""Run the daily ingestion, planning, validation and cleaning steps on a single snapshot."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from castlake.operators.snapshots import list_snapshots
from castlake.plans.fetch import health, paging
from castlake.plans.lake import casts, ingest, records, silver
from castlake.plans.quality import events
from castlake.session import run_concurrently
from castlake.sources import scratch, tables
from castlake.sources.lake import Lake

# 2024-04-17 10:33 UTC, in epoch seconds.
DEFAULT_AS_OF_TIME = 1_713_350_000

_SCHEMA = "uploaded_at bigint, step string, row_count bigint, flagged bigint"
# SQL predicates that flag the rows needing attention, by step.
_FLAG_CONDITIONS = {
    "pages_to_refetch": "true",
    "landing_completeness": "not complete",
    "page_status_check": "verdict != 'ok'",
    "dedup_silver_events": "copies > 1",
    "event_date_validation": "rejected",
}


def run_checklist(lake: Lake, data_dir: str, snapshot: int) -> dict[str, DataFrame]:
    """Run every step on one snapshot, overwriting only that snapshot's outputs, and return the results by step."""
    read_args = (lake.spark, data_dir, snapshot)
    write_args = (lake.spark, data_dir, lake.root, snapshot)
    results = {"land_raw_pages": ingest.land_raw_pages(*write_args)}
    results["silver_events_job"] = silver.silver_events_job(*write_args)
    events_with_id = results["silver_events_job"].dropna(subset="id")
    casts.silver_cast_members(*write_args)
    page_summary = health.materialize_page_summary(
        tables.pages(lake.spark, data_dir, snapshot=snapshot)
    )
    steps = {
        "listing_page_plan": lambda: paging.listing_page_plan(*read_args, page_summary),
        "overflow_page_plan": lambda: paging.overflow_page_plan(
            *read_args, page_summary
        ),
        "pages_to_refetch": lambda: paging.pages_to_refetch(*read_args, page_summary),
        "landing_completeness": lambda: paging.landing_completeness(
            *read_args, page_summary
        ),
        "page_status_check": lambda: health.page_status_check(
            *write_args, page_summary
        ),
        "compact_character_records": lambda: records.compact_character_records(
            *write_args
        ),
        "dedup_silver_events": lambda: events.deduplicate_events(
            lake, events_with_id, snapshot
        ),
        "event_date_validation": lambda: events.validate_dates(lake, events_with_id),
    }
    return results | dict(
        zip(steps, run_concurrently(lake.spark, lambda step: steps[step](), steps))
    )


def single_snapshot_checks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    moment: int = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Run the daily steps on the latest snapshot as of `moment`, and count each step's total and flagged rows."""
    snapshot = max(
        (
            uploaded_at
            for uploaded_at in list_snapshots(tables.pages(spark, data_dir))
            if uploaded_at <= moment
        ),
        default=None,
    )
    if snapshot is None:
        return scratch.empty(spark, _SCHEMA)
    results = run_checklist(Lake.at(spark, root), data_dir, snapshot)

    # Count all steps in one query so they can reuse the two request plans that `pages_to_refetch` also needs.
    flag_dfs = (
        df.select(
            lit(step).alias("step"),
            expr(_FLAG_CONDITIONS.get(step, "false")).alias("flag"),
        )
        for step, df in results.items()
    )
    counts_df = (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("step")
        .agg(count("*"), count_if("flag"))
    )
    counts = {
        step: (row_count, flagged_count)
        for step, row_count, flagged_count in counts_df.collect()
    }

    def build_summary_row(step: str) -> tuple:
        row_count, flagged_count = counts.get(step, (0, 0))
        return (
            snapshot,
            step,
            row_count,
            flagged_count if step in _FLAG_CONDITIONS else None,
        )

    return spark.createDataFrame([build_summary_row(step) for step in results], _SCHEMA)

"""Repair landed snapshots using refetched responses for failed and missing requests."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_multiply,
    when,
    zeroifnull,
)

from castlake.operators.ranking import max_row_per_group
from castlake.operators.snapshots import filter_snapshots, list_snapshots
from castlake.plans.fetch.paging import find_failed_requests
from castlake.plans.lake import gold, runs
from castlake.plans.lake.ingest import land
from castlake.plans.lake.silver import DEFAULT_RUN_DATE
from castlake.sources import landing, tables
from castlake.sources.catalogue import DATASETS
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake
from castlake.sources.ledger import Ledger
from castlake.sources.pages import (
    PAGE_SIZE,
    matches_name_pattern,
    is_usable,
    filter_listing_pages,
    parse_pages,
)
from castlake.sources.scratch import materialize

_PAGE_KEY = ["dataset", "uploaded_at", "file_name"]


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Return pages with a valid file name, a successful response and an offset matching their page number."""
    offset_matches = col("response.data.offset") == try_multiply("page", lit(PAGE_SIZE))
    return (
        parse_pages(filter_listing_pages(pages))
        .filter(is_usable() & offset_matches)
        .select(*pages.columns)
    )


def apply_refetch_responses(
    lake: Lake, responses: DataFrame, run_date: date
) -> DataFrame:
    """Upsert the latest valid response for each invalid or missing page and rebuild the affected snapshots.

    Returns the keys of the applied pages. A snapshot's tasks are reset to pending before any of its
    pages change, so an interrupted run can be resumed.
    """
    dataset_name = coalesce(
        *(when(matches_name_pattern(dataset), dataset.name) for dataset in DATASETS)
    )
    valid_responses = filter_valid_pages(
        filter_snapshots(responses, *landing.list_landed_snapshots(lake)).withColumn(
            "dataset", dataset_name
        )
    )
    updates = materialize(
        max_row_per_group(valid_responses, _PAGE_KEY, ["landed_at", "body"])
    )
    if candidate_snapshots := list_snapshots(updates):
        landed_pages = reduce(
            DataFrame.union,
            (
                tables.pages(lake.spark, lake.root, snapshot=snapshot_id)
                for snapshot_id in candidate_snapshots
            ),
        )
        # Materialize the keys alone: bodies inflate the size estimate, preventing a broadcast and shuffling every landed body.
        update_keys = materialize(updates.select(*_PAGE_KEY))
        # The keys are unique, so an inner join is safe. A semi join would be repeated for each dataset and snapshot in the union.
        already_valid = filter_valid_pages(landed_pages.join(update_keys, _PAGE_KEY))
        updates = materialize(updates.join(already_valid, _PAGE_KEY, "left_anti"))
        for snapshot in list_snapshots(updates):
            Ledger(lake, snapshot).begin_attempt(list(runs.TASKS))
        landing.store_pages(lake, updates)
    runs.run_pending_tasks(lake.spark, lake.root, run_date)
    return updates.select(*_PAGE_KEY)


def apply_refetched_pages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply valid refetched pages, rebuild only the affected snapshots, and return metrics for every snapshot.

    Snapshots missing from the lake are first processed by the daily run.
    """
    lake = Lake.at(spark, root)
    responses = tables.refetched_pages(spark, data_dir)
    land(
        lake,
        data_dir,
        only=~col("uploaded_at").isin(landing.list_landed_snapshots(lake)),
    )
    runs.run_pending_tasks(spark, lake.root, run_date)
    applied_pages = apply_refetch_responses(lake, responses, run_date)
    snapshots = landing.list_landed_snapshots(lake)

    one = lit(1)
    member_count = array_size("characters.character_id")
    metric_sources = [
        (filter_snapshots(responses, *snapshots), {"answers": one}),
        (applied_pages, {"applied": one}),
        (
            find_failed_requests(
                tables.pages(spark, lake.root if snapshots else data_dir)
            ),
            {"open_requests": one},
        ),
        (lake.read(SILVER_CHARACTERS, snapshots), {"character_rows": one}),
        (
            lake.read(SILVER_EVENTS, snapshots),
            {"event_rows": one, "member_entries": member_count},
        ),
        (
            lake.read(gold.CHARACTERS_PER_YEAR, snapshots),
            {"character_years": col("distinct_characters")},
        ),
    ]
    all_metrics = spark.range(1).select(
        explode(lit(snapshots).cast("array<bigint>")).alias("uploaded_at")
    )
    for source_df, metric_columns in metric_sources:
        source_metrics = source_df.withColumns(metric_columns).select(
            "uploaded_at", *metric_columns
        )
        all_metrics = all_metrics.unionByName(source_metrics, allowMissingColumns=True)
    response_count, applied_count, *other_totals = (
        zeroifnull(F.sum(name)).alias(name) for name in all_metrics.columns[1:]
    )
    return all_metrics.groupBy("uploaded_at").agg(
        response_count,
        applied_count,
        (count("applied") > 0).alias("rebuilt"),
        *other_totals,
    )

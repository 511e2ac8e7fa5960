"""Plan the paginated requests for a fetch and reconcile the landed pages against the plan.

Jobs that accept `digest`, the output of `health.materialize_page_summary`, use it to avoid reparsing pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    posexplode_outer,
    try_sum,
    when,
    zeroifnull,
)

from castlake.operators.sequences import explode_range
from castlake.plans.fetch.digest import (
    EVENT_SIZE_SCHEMA,
    has_page_summary,
    with_page_summary,
)
from castlake.sources import tables
from castlake.sources.catalogue import CHARACTERS, EVENTS, OVERFLOW
from castlake.sources.pages import (
    ID_ONLY_RECORD,
    INLINE_LIMIT,
    LISTING_KEY,
    PAGE_SIZE,
    in_dataset,
    filter_listing_pages,
    parse_pages,
    records,
)
from castlake.sources.scratch import materialize


def _explode_event_records(digest: DataFrame) -> DataFrame:
    return digest.filter(in_dataset(EVENTS)).select("uploaded_at", inline("results"))


def _build_page_requests(
    listings_df: DataFrame, total_col: str, file_prefix: Column, page_size: int
) -> DataFrame:
    """Build one request per listing page. If the total is a multiple of the page size, the last page is empty."""
    requests_df = explode_range(
        listings_df.filter(col(total_col) >= 0),
        expr(f"{total_col} div {page_size}"),
        "page",
    )
    return requests_df.withColumns(
        {
            "page_offset": col("page") * page_size,
            "file_name": format_string("%s_%d.json", file_prefix, "page"),
        }
    )


def plan_listing_requests(
    totals_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Plan the requests for each dataset and snapshot, using the maximum `total` reported by its pages."""
    listings_df = totals_df.groupBy("dataset", "uploaded_at").agg(
        F.max("total").alias("total")
    )
    return _build_page_requests(listings_df, "total", col("dataset"), page_size).select(
        "dataset",
        "uploaded_at",
        "page",
        "page_offset",
        lit(page_size).alias("page_limit"),
        "file_name",
    )


def find_overflow_events(
    event_records_df: DataFrame, inline_limit: int = INLINE_LIMIT
) -> DataFrame:
    """Return events with more members than `inline_limit`, along with the URI of the full member list."""
    return (
        event_records_df.filter(col("id").isNotNull())
        .groupBy(col("id").alias("event_id"), "uploaded_at")
        .agg(
            F.max("characters.available").alias("available"),
            F.min("characters.collectionURI").alias("collection_uri"),
        )
        .filter(col("available") > inline_limit)
    )


def plan_overflow_requests(
    event_records_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Plan the requests for the full member list of every overflow event."""
    file_prefix = format_string(f"{OVERFLOW.file_prefix}%d", "event_id")
    return _build_page_requests(
        find_overflow_events(event_records_df), "available", file_prefix, page_size
    ).select(
        "uploaded_at",
        "event_id",
        "page",
        "available",
        "page_offset",
        "file_name",
        "collection_uri",
    )


def find_failed_requests(pages_df: DataFrame) -> DataFrame:
    """Return planned pages that are `missing`, `unusable` or contain another page's records (`wrong_offset`)."""
    return classify_requests(pages_df).dropna(subset="reason")


def classify_requests(pages_df: DataFrame) -> DataFrame:
    """Return every planned page with a `reason` to refetch it, or null if no refetch is needed."""
    file_keys = ["dataset", "uploaded_at", "file_name"]
    summary_df = with_page_summary(pages_df, EVENT_SIZE_SCHEMA)
    if not has_page_summary(pages_df):
        # Both plans and the check read the page bodies, so materialize the fields they need to parse only once.
        event_results = when(in_dataset(EVENTS), col("results")).alias("results")
        summary_df = materialize(
            summary_df.select(*file_keys, "usable", "offset", "total", event_results)
        )
    listing_requests_df = plan_listing_requests(
        summary_df.filter(~in_dataset(OVERFLOW))
    )
    overflow_requests_df = plan_overflow_requests(
        _explode_event_records(summary_df)
    ).withColumn("dataset", lit(OVERFLOW.name))
    planned_df = listing_requests_df.select(*file_keys, "page_offset").union(
        overflow_requests_df.select(*file_keys, "page_offset")
    )
    reason = (
        when(col("usable").isNull(), "missing")
        .when(~col("usable"), "unusable")
        .when(~col("offset").eqNullSafe(col("page_offset")), "wrong_offset")
    )
    return planned_df.join(summary_df, file_keys, "left").select(
        *file_keys, reason.alias("reason")
    )


def compute_listing_totals(pages_df: DataFrame) -> DataFrame:
    """Compute the expected, reported and actual record counts for each listing."""
    entries_df = with_page_summary(filter_listing_pages(pages_df)).select(
        *LISTING_KEY,
        "total",
        "count",
        posexplode_outer("results.id").alias("position", "id"),
    )
    # Page-level values repeat on every exploded row, so count them only on each page's first row.
    is_first_row = zeroifnull("position") == 0
    totals_df = entries_df.groupBy(*LISTING_KEY).agg(
        count_if(is_first_row).alias("pages"),
        F.max("total").alias("expected_records"),
        try_sum(when(is_first_row, zeroifnull("count")).otherwise(0)).alias(
            "reported_records"
        ),
        count("position").alias("records"),
        count_distinct("id").alias("distinct_ids"),
    )
    return totals_df.withColumn(
        "complete", col("distinct_ids").eqNullSafe(col("expected_records"))
    )


def find_duplicate_records(pages_df: DataFrame) -> DataFrame:
    """Return IDs duplicated within a listing, which happens when offsets shift between requests."""
    records_df = records(filter_listing_pages(pages_df), ID_ONLY_RECORD).filter(
        col("id").isNotNull()
    )
    return (
        records_df.groupBy(*LISTING_KEY, col("id").alias("record_id"))
        .agg(
            count("*").alias("copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter(col("copies") > 1)
    )


def listing_page_plan(
    spark: SparkSession,
    data_dir: str,
    snapshot: int | None = None,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Plan the page requests for each snapshot's full character and event listings."""
    if digest is not None:
        return plan_listing_requests(digest.filter(~in_dataset(OVERFLOW)))
    parsed_df = parse_pages(
        tables.pages(spark, data_dir, CHARACTERS, EVENTS, snapshot=snapshot)
    )
    return plan_listing_requests(
        parsed_df.select("dataset", "uploaded_at", "response.data.total")
    )


def overflow_page_plan(
    spark: SparkSession,
    data_dir: str,
    snapshot: int | None = None,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Plan the additional page requests for events whose inline member list is truncated."""
    if digest is not None:
        return plan_overflow_requests(_explode_event_records(digest))
    return plan_overflow_requests(
        records(
            tables.pages(spark, data_dir, EVENTS, snapshot=snapshot), EVENT_SIZE_SCHEMA
        )
    )


def pages_to_refetch(
    spark: SparkSession,
    data_dir: str,
    snapshot: int | None = None,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Return the planned pages to refetch, with the reason, so a retry need not repeat the entire fetch."""
    if digest is not None:
        return find_failed_requests(digest)
    return find_failed_requests(tables.pages(spark, data_dir, snapshot=snapshot))


def landing_completeness(
    spark: SparkSession,
    data_dir: str,
    snapshot: int | None = None,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Check whether each listing's distinct record count matches the total reported by the catalogue."""
    if digest is not None:
        return compute_listing_totals(digest)
    return compute_listing_totals(tables.pages(spark, data_dir, snapshot=snapshot))


def paging_overlaps(
    spark: SparkSession, data_dir: str, snapshot: int | None = None
) -> DataFrame:
    """Return records duplicated within a listing, with the first and last page they appear on."""
    return find_duplicate_records(tables.pages(spark, data_dir, snapshot=snapshot))

"""Monitor the status, schema and timeliness of landed pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    try_multiply,
    unix_seconds,
    when,
    zeroifnull,
)

from castlake.functions.json import json_type, blank_string_values
from castlake.functions.numbers import lower_median
from castlake.operators.snapshots import with_calendar
from castlake.plans.fetch.digest import (
    EVENT_SIZE_SCHEMA,
    has_page_summary,
    with_page_summary,
)
from castlake.sources import tables
from castlake.sources.lake import Lake, Table
from castlake.sources.pages import (
    ANY_RECORD,
    PAGE_SIZE,
    filter_listing_pages,
    extract_page_number,
    parse_pages,
)
from castlake.sources.scratch import materialize

DEADLINE_SECONDS = 7200

QUARANTINED_PAGES = Table(
    "quarantine/pages",
    "uploaded_at bigint, dataset string, file_name string, verdict string, code string, records bigint, body string",
)

_FETCH_KEYS = ["dataset", "uploaded_at"]


def _first_failed_check(page_number: Column) -> Column:
    """Return the name of the first check that a page summary fails, or null if all pass."""
    checks = {
        "unreadable": col("readable"),
        "bad_status": col("succeeded"),
        "no_results": col("results").isNotNull(),
        "count_mismatch": col("count") == array_size("results"),
        "offset_mismatch": col("offset") == try_multiply(page_number, lit(PAGE_SIZE)),
    }
    return coalesce(
        *(when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )


def materialize_page_summary(pages_df: DataFrame) -> DataFrame:
    """Parse pages once for all plans and checks. Only pages that fail a check keep their body, for quarantine."""
    failed_body = when(
        _first_failed_check(extract_page_number()).isNotNull(), col("body")
    )
    return materialize(
        with_page_summary(pages_df, EVENT_SIZE_SCHEMA)
        .withColumn("body", failed_body)
        .drop("landed_at")
    )


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Set each page's `verdict` to its first failed check, or "ok". Only failed pages keep their body."""
    failed_check = _first_failed_check(col("page"))
    return with_page_summary(filter_listing_pages(pages_df)).select(
        *_FETCH_KEYS,
        "file_name",
        coalesce(failed_check, lit("ok")).alias("verdict"),
        "code",
        zeroifnull(array_size("results").cast("bigint")).alias("records"),
        when(failed_check.isNotNull(), col("body")).alias("body"),
    )


def validate_and_quarantine_pages(lake: Lake, pages_df: DataFrame) -> DataFrame:
    """Write invalid pages to the quarantine table and return the validation results for all pages."""
    results_df = classify_pages(pages_df)
    if not has_page_summary(pages_df):
        results_df = materialize(results_df)
    lake.write_snapshots(
        QUARANTINED_PAGES,
        results_df.filter(col("verdict") != "ok"),
        derived_from=results_df,
    )
    return results_df.drop("body")


def count_field_types(pages_df: DataFrame) -> DataFrame:
    """Count records by top-level field and JSON type for each dataset and snapshot."""
    readable_df = parse_pages(pages_df).filter(col("response").isNotNull())
    fields_df = (
        parse_pages(
            readable_df.select(*_FETCH_KEYS, blank_string_values("body").alias("body")),
            ANY_RECORD,
        )
        .select(*_FETCH_KEYS, explode("response.data.results").alias("record"))
        .select(
            *_FETCH_KEYS, map_keys("record").alias("keys"), posexplode_outer("record")
        )
    )
    # Each record has exactly one first exploded row, so summing `opened` counts records in the same pass.
    is_first_row = zeroifnull("pos") == 0
    is_first_key_occurrence = array_position("keys", col("key")) == col("pos") + 1
    grouped_fields = fields_df.groupBy(
        *_FETCH_KEYS,
        col("key").alias("field"),
        json_type(col("value")).alias("json_type"),
    )
    counts_df = materialize(
        grouped_fields.agg(
            count_if(is_first_key_occurrence).alias("records"),
            count_if(is_first_row).alias("opened"),
        )
    )

    # One row per dataset and snapshot, so it is small enough to broadcast.
    totals_df = (
        counts_df.groupBy(*_FETCH_KEYS)
        .agg(F.sum("opened").alias("all_records"))
        .withColumn(
            "dataset_since", F.min("uploaded_at").over(Window.partitionBy("dataset"))
        )
    )
    snapshot = col("uploaded_at")
    field_first_seen = F.min(snapshot).over(
        Window.partitionBy("dataset", "field", "json_type")
    )
    return (
        counts_df.filter(col("records") > 0)
        .join(broadcast(totals_df), _FETCH_KEYS)
        .withColumn("share", col("records") / col("all_records"))
        .withColumn(
            "is_new", (snapshot == field_first_seen) & (snapshot > col("dataset_since"))
        )
        .select(*_FETCH_KEYS, "field", "json_type", "records", "share", "is_new")
    )


def compute_landing_delays(
    pages_df: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Summarize the delay between run start and page landing for each dataset and snapshot.

    `overrun_pages` counts pages that landed after the next run had started.
    """
    landed_seconds = unix_seconds("landed_at")
    delays_df = with_calendar(pages_df, pages_df).withColumn(
        "delay", landed_seconds - col("uploaded_at")
    )
    summary_df = delays_df.groupBy(*_FETCH_KEYS).agg(
        count("*").alias("pages"),
        lower_median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
        count_if(col("delay") > deadline_seconds).alias("late_pages"),
        count_if(landed_seconds >= col("next_at")).alias("overrun_pages"),
    )
    return summary_df.withColumn("on_schedule", col("late_pages") == 0)


def page_status_check(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Validate the status and structure of every page, quarantine invalid pages, and return all results."""
    if digest is not None:
        return validate_and_quarantine_pages(Lake.at(spark, root), digest)
    return validate_and_quarantine_pages(
        Lake.at(spark, root), tables.pages(spark, data_dir, snapshot=snapshot)
    )


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in records, flagging new ones.

    The other jobs read with explicit schemas, so they would silently ignore a new field.
    """
    return count_field_types(tables.pages(spark, data_dir))


def landing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset in each snapshot landed within two hours."""
    return compute_landing_delays(tables.pages(spark, data_dir))

"""Combine the fetch and silver checks into a single on-call alert feed with severity levels."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from castlake.operators.snapshots import filter_snapshots, list_snapshots
from castlake.plans.fetch.health import compute_landing_delays, classify_pages
from castlake.plans.fetch.paging import classify_requests
from castlake.plans.quality.events import flag_date_problems
from castlake.plans.quality.profiles import check_row_counts
from castlake.sources import tables
from castlake.sources.catalogue import CHARACTERS, EVENTS


class AlertThresholds(NamedTuple):
    """Percentages that a metric must exceed to trigger an alert at each severity level."""

    warning: int
    critical: int


DEFAULT_THRESHOLDS: Mapping[str, AlertThresholds] = {
    "bad_pages": AlertThresholds(2, 10),
    "late_pages": AlertThresholds(0, 10),
    "missing_pages": AlertThresholds(0, 10),
    "absent_dataset": AlertThresholds(0, 0),
    "repeated_rows": AlertThresholds(1, 5),
    "unnamed_rows": AlertThresholds(5, 20),
    "size_change": AlertThresholds(5, 20),
    "rejected_dates": AlertThresholds(5, 20),
}


def compute_landing_metrics(pages: DataFrame) -> DataFrame:
    """Count the pages that failed validation and those that missed the deadline, per dataset and snapshot."""
    grouped_pages = classify_pages(pages).groupBy("dataset", "uploaded_at")
    bad_counts = grouped_pages.agg(
        count_if(col("verdict") != "ok").alias("bad_pages"), count("*").alias("pages")
    )
    delays = compute_landing_delays(pages)
    return _unpivot_metrics(bad_counts, "dataset", bad_pages="pages").union(
        _unpivot_metrics(delays, "dataset", late_pages="pages")
    )


def compute_completeness_metrics(pages: DataFrame) -> DataFrame:
    """Detect incomplete fetches per dataset and snapshot: planned pages that never landed, or no pages at all."""
    grouped_requests = classify_requests(pages).groupBy("dataset", "uploaded_at")
    is_missing = col("reason") == "missing"
    missing_counts = grouped_requests.agg(
        count_if(is_missing).alias("missing_pages"), count("*").alias("planned")
    )
    # Overflow pages are only expected when events require them, in which case they count as planned pages.
    absent_names = array_except(
        lit([CHARACTERS.name, EVENTS.name]), collect_set("dataset")
    ).alias("unseen")
    absent_datasets = (
        pages.groupBy("uploaded_at")
        .agg(absent_names)
        .withColumn("dataset", explode("unseen"))
    )
    absent_datasets = absent_datasets.withColumn(
        "absent_dataset", lit(1).cast("bigint")
    )
    return _unpivot_metrics(missing_counts, "dataset", missing_pages="planned").union(
        _unpivot_metrics(absent_datasets, "dataset", absent_dataset="absent_dataset")
    )


def compute_silver_metrics(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute duplicate, missing-name and rejected-date counts and row count change per silver table and snapshot."""
    row_counts = check_row_counts(silver_tables).withColumn(
        "size_change", F.abs(col("row_count") - col("previous_count"))
    )
    date_counts = (
        flag_date_problems(silver_tables["silver_events"])
        .groupBy(lit("silver_events").alias("table_name"), "uploaded_at")
        .agg(
            count_if("rejected").alias("rejected_dates"), count("*").alias("row_count")
        )
    )
    denominators = {
        "repeated_rows": "row_count",
        "unnamed_rows": "row_count",
        "size_change": "previous_count",
    }
    return _unpivot_metrics(row_counts, "table_name", **denominators).union(
        _unpivot_metrics(date_counts, "table_name", rejected_dates="row_count")
    )


def evaluate_alerts(
    metrics: DataFrame, thresholds: Mapping[str, AlertThresholds] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the metrics that exceed a threshold, with their severity `level`. Those without thresholds never alert."""

    def exceeds(percent: int) -> Column:
        return col("affected") * 100 > col("out_of") * percent

    def get_severity(threshold: AlertThresholds) -> Column:
        return when(exceeds(threshold.critical), "critical").when(
            exceeds(threshold.warning), "warning"
        )

    severities = [
        when(col("measure") == name, get_severity(threshold))
        for name, threshold in thresholds.items()
    ]
    return metrics.withColumn("level", coalesce(*severities)).dropna(subset="level")


def _unpivot_metrics(
    report: DataFrame, subject_col: str, **denominators: str
) -> DataFrame:
    """Unpivot a report's count columns into rows. `denominators` maps each count column to its denominator column."""
    metric_structs = [
        struct(
            lit(metric).alias("measure"),
            col(metric).alias("affected"),
            col(denominator).alias("out_of"),
        )
        for metric, denominator in denominators.items()
    ]
    return report.select(
        "uploaded_at", col(subject_col).alias("subject"), inline(array(*metric_structs))
    )


def snapshot_alerts(
    spark: SparkSession, data_dir: str, snapshot: int | None = None
) -> DataFrame:
    """Return each snapshot's warnings and critical alerts in one table, showing which runs need attention."""
    pages, silver_tables = tables.pages(
        spark, data_dir, snapshot=snapshot
    ), tables.silver(spark, data_dir)
    if snapshot is not None:
        # Include the previous snapshot as the baseline for the row count change.
        recent_snapshots = [
            uploaded_at
            for uploaded_at in list_snapshots(*silver_tables.values())
            if uploaded_at <= snapshot
        ][-2:]
        silver_tables = {
            name: filter_snapshots(table, *recent_snapshots)
            for name, table in silver_tables.items()
        }
    alerts = evaluate_alerts(
        compute_landing_metrics(pages)
        .union(compute_completeness_metrics(pages))
        .union(compute_silver_metrics(silver_tables))
    )
    return alerts if snapshot is None else filter_snapshots(alerts, snapshot)

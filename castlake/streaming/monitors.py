"""Streaming monitors for an in-progress fetch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    octet_length,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import max_row_per_group
from castlake.sources.pages import (
    LISTING_KEY,
    PAGE_SIZE,
    is_usable,
    filter_listing_pages,
    parse_pages,
)
from castlake.sources.versioned import UpsertTable
from castlake.streaming.job import StreamJob

# Alert levels in descending severity, mapped to the failure percentage that must be exceeded.
ERROR_THRESHOLDS = {"critical": 50, "warning": 10}
BURST_GAP = "5 minutes"


def compute_listing_readiness(page_status_df: DataFrame) -> DataFrame:
    """Return each listing's planned and usable page counts and, if it is complete, when its last page landed."""
    plan_df = page_status_df.groupBy(*LISTING_KEY).agg(
        expr(f"max(total) div {PAGE_SIZE} + 1").alias("planned_pages")
    )
    planned_usable_at = when(col("page") < col("planned_pages"), col("usable_at"))
    return (
        null_safe_join(page_status_df, plan_df, LISTING_KEY)
        .groupBy(*LISTING_KEY, "planned_pages")
        .agg(
            count(planned_usable_at).alias("usable_pages"),
            F.max(planned_usable_at).alias("ready_at"),
        )
        .withColumn(
            "ready_at",
            when(col("usable_pages") == col("planned_pages"), col("ready_at")),
        )
    )


def merge_slots_into_bursts(slots_df: DataFrame) -> DataFrame:
    """Sessionize each fetch by merging consecutive time slots whose nearest pages are at most `BURST_GAP` apart."""
    fetch_key = ["dataset", "uploaded_at"]
    fetch_window = Window.partitionBy(*fetch_key).orderBy("first_landed_at")
    burst_timeout_at = lag("last_landed_at").over(fetch_window) + expr(
        f"interval {BURST_GAP}"
    )
    return (
        slots_df.withColumn("opens_burst", col("first_landed_at") > burst_timeout_at)
        .withColumn("burst", count_if("opens_burst").over(fetch_window))
        .groupBy(*fetch_key, "burst")
        .agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("pages").alias("pages"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .drop("burst")
    )


class ListingReadiness(StreamJob):
    """Tracks which listings have all their pages, so that silver processing can start.

    A listing's page count is unbounded and its planned count grows when a later page reports a larger
    total. The job therefore stores one small status row per page rather than a set of pages per listing.
    """

    @property
    def _receipts(self) -> UpsertTable:
        schema = "dataset string, uploaded_at bigint, event_id bigint, page bigint, total bigint, usable_at timestamp"
        agg_exprs = [F.max(column).alias(column) for column in ("total", "usable_at")]
        return self._upsert_table(
            "receipts",
            schema,
            lambda df: df.groupBy(*LISTING_KEY, "page").agg(*agg_exprs),
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        total = col("response.data.total")
        page_status_df = parse_pages(filter_listing_pages(stream_df)).select(
            *LISTING_KEY,
            "page",
            when(is_usable() & (total >= 0), total).alias("total"),
            when(is_usable(), col("landed_at")).alias("usable_at"),
        )
        return page_status_df.writeStream.foreachBatch(self._receipts.upsert)

    def result(self) -> DataFrame:
        return compute_listing_readiness(self._receipts.read())


class _WindowedMonitor(StreamJob):
    """Base class for monitors whose state is a few counters per `landed_at` window, regardless of page volume.

    By default windows never expire, so every late page is counted. A `horizon` such as "30 days" sets a
    watermark: older windows are evicted from the state, and pages later than the watermark are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, horizon: str | None = None
    ):
        super().__init__(spark, folder)
        self.horizon = horizon

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(
            stream_df.withWatermark("landed_at", self.horizon)
            if self.horizon
            else stream_df
        )


class PageErrorWindows(_WindowedMonitor):
    """Assigns an alert level to each dataset's failure rate over ten-minute windows sliding every five minutes."""

    @property
    def _windows(self) -> UpsertTable:
        schema = (
            "dataset string, window_start timestamp, pages bigint, failed_pages bigint"
        )
        keys = ["dataset", "window_start"]
        metrics = ["pages", "failed_pages"]
        # A window's counts only increase, so the maximum row is also the latest.
        return self._upsert_table(
            "windows", schema, lambda df: max_row_per_group(df, keys, metrics)
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        outcomes_df = parse_pages(stream_df).select(
            "dataset", "landed_at", is_usable().alias("usable")
        )
        counts_df = outcomes_df.groupBy(
            "dataset", window("landed_at", "10 minutes", "5 minutes")
        ).agg(count("*").alias("pages"), count_if(~col("usable")).alias("failed_pages"))
        updates_df = counts_df.withColumn("window_start", col("window.start")).drop(
            "window"
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self._windows.upsert
        )

    def result(self) -> DataFrame:
        failed = col("failed_pages")
        pages = col("pages")
        levels = [
            when(failed * 100 > pages * percent, level)
            for level, percent in ERROR_THRESHOLDS.items()
        ]
        return self._windows.read().withColumn("level", coalesce(*levels, lit("ok")))


class LandingBursts(_WindowedMonitor):
    """Splits each fetch into bursts separated by more than five minutes without a page.

    A session window would shuffle all pages of a fetch to one task. Pages in the same five-minute slot
    always belong to the same burst, so they are pre-aggregated per slot in parallel and only slots are merged.
    """

    @property
    def _slots(self) -> UpsertTable:
        schema = (
            "dataset string, uploaded_at bigint, slot timestamp, "
            "pages bigint, body_bytes bigint, first_landed_at timestamp, last_landed_at timestamp"
        )
        keys = ["dataset", "uploaded_at", "slot"]
        metrics = ["pages", "body_bytes", "first_landed_at", "last_landed_at"]
        # A slot's page count only increases, so the maximum row is also the latest.
        return self._upsert_table(
            "slots", schema, lambda df: max_row_per_group(df, keys, metrics)
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        slot_stats_df = stream_df.groupBy(
            "dataset", "uploaded_at", window("landed_at", BURST_GAP)
        ).agg(
            count("*").alias("pages"),
            F.sum(octet_length("body")).alias("body_bytes"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        updates_df = slot_stats_df.withColumn("slot", col("window.start")).drop(
            "window"
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self._slots.upsert
        )

    def result(self) -> DataFrame:
        return merge_slots_into_bursts(self._slots.read())


def stream_listing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages and report whether and when each listing became complete."""
    return ListingReadiness(spark).follow(data_dir)


def stream_page_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages and return the failure count and alert level for each sliding window."""
    return PageErrorWindows(spark).follow(data_dir)


def stream_landing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages and return each fetch's bursts of activity, which expose stalls and late retries."""
    return LandingBursts(spark).follow(data_dir)

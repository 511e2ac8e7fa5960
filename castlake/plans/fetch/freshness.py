"""Compare each fetch with earlier ones to detect unchanged and stale pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    octet_length,
    when,
)

from castlake.functions.dates import parse_timestamp
from castlake.functions.json import nullable_struct
from castlake.operators.joins import null_safe_join
from castlake.sources import tables
from castlake.sources.catalogue import CHARACTERS
from castlake.sources.pages import INTEGER, TEXT, parse_pages, records
from castlake.sources.scratch import materialize


def compare_page_etags(pages_df: DataFrame) -> DataFrame:
    """Count page changes per dataset and snapshot by comparing ETags with the previous snapshot."""
    fetch_keys = ["dataset", "uploaded_at"]
    dataset_window = Window.partitionBy("dataset").orderBy("uploaded_at")
    # One row per dataset and snapshot, so it is small enough to broadcast.
    previous_fetches_df = (
        pages_df.groupBy(*fetch_keys)
        .count()
        .select(
            *fetch_keys,
            lag("uploaded_at").over(dataset_window).alias("previous_at"),
            lag("count").over(dataset_window).alias("previous_pages"),
        )
        .dropna(subset="previous_at")
    )
    file_window = Window.partitionBy("dataset", "file_name").orderBy("uploaded_at")
    compared_df = (
        parse_pages(pages_df)
        .select(
            *fetch_keys,
            "file_name",
            "response.etag",
            octet_length("body").alias("size"),
        )
        .withColumn("last_seen", lag("uploaded_at").over(file_window))
        .withColumn("same_tag", col("etag") == lag("etag").over(file_window))
    )
    in_previous = col("last_seen").eqNullSafe(col("previous_at"))
    etag_matches = col("same_tag")
    return (
        compared_df.join(broadcast(previous_fetches_df), fetch_keys)
        .groupBy(*fetch_keys)
        .agg(
            count_if(~in_previous).alias("added"),
            (F.max("previous_pages") - count_if(in_previous)).alias("removed"),
            count_if(in_previous & etag_matches.isNull()).alias("untagged"),
            count_if(in_previous & etag_matches).alias("unchanged"),
            count_if(in_previous & ~etag_matches).alias("changed"),
            F.sum(when(in_previous & etag_matches, col("size")).otherwise(0)).alias(
                "unchanged_bytes"
            ),
        )
    )


def find_stale_pages(character_pages_df: DataFrame) -> DataFrame:
    """Return pages with records whose `modified` timestamp is older than a version from an earlier snapshot."""
    versions_df = materialize(
        records(character_pages_df, nullable_struct(id=INTEGER, modified=TEXT))
        .select(
            "uploaded_at",
            "file_name",
            "id",
            parse_timestamp("modified").alias("modified_at"),
        )
        .dropna()
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("uploaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks_df = (
        versions_df.groupBy("id", "uploaded_at")
        .agg(F.max("modified_at").alias("freshest"))
        .select(
            "id",
            "uploaded_at",
            F.max("freshest").over(preceding_window).alias("known_before"),
        )
    )
    return (
        null_safe_join(versions_df, high_watermarks_df, ["id", "uploaded_at"])
        .groupBy("uploaded_at", "file_name")
        .agg(
            count("*").alias("dated_records"),
            count_if(col("modified_at") < col("known_before")).alias("stale_records"),
        )
        .filter(col("stale_records") > 0)
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each fetch is unchanged from the previous one, i.e. what conditional requests would save."""
    return compare_page_etags(tables.pages(spark, data_dir))


def stale_character_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find character pages served from a stale cache, which status and structure checks cannot detect."""
    return find_stale_pages(tables.pages(spark, data_dir, CHARACTERS))

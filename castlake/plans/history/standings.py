"""Character rankings by count metric, and changes in ranks and counts over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    explode,
    get,
    least,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from castlake.functions.dates import SECONDS_PER_DAY
from castlake.operators.ranking import ordered_scan, top_k
from castlake.operators.snapshots import (
    as_of,
    align_with_previous_snapshot,
    with_calendar,
)
from castlake.plans.views import get_comic_counts
from castlake.sources import tables
from castlake.sources.catalogue import COUNT_COLUMNS
from castlake.sources.scratch import materialize

# 2024-04-13 09:20 UTC, in epoch seconds.
DEFAULT_AS_OF_TIME = 1_713_000_000


def get_top_ids_by_metric(characters: DataFrame, k: int) -> DataFrame:
    """Return the top `k` ids per snapshot for each of the four count metrics."""
    max_counts = [F.max(column).alias(column) for column in COUNT_COLUMNS]
    deduplicated_df = characters.groupBy("id", "uploaded_at").agg(
        F.min("name").alias("name"), *max_counts
    )
    metrics_df = deduplicated_df.unpivot(
        ["uploaded_at", "id", "name"], list(COUNT_COLUMNS), "metric", "value"
    ).dropna(subset="value")
    ranked_df = top_k(
        metrics_df, k, [desc("value"), "id"], per=["uploaded_at", "metric"]
    )
    return ranked_df.select("metric", "place", "uploaded_at", "id", "name", "value")


def rank_top_candidates(counts: DataFrame, size: int) -> DataFrame:
    """Compute the exact rank (`place`) of each id in the top `size` of a snapshot or an adjacent snapshot.

    To avoid sorting whole snapshots, rows are bucketed using the snapshot's candidates (at most 3 * `size`) as
    boundaries. A candidate's rank is the cumulative row count up to and including its own bucket.
    """
    top_df = with_calendar(
        top_k(counts, size, [desc("comics"), "id"], per=["uploaded_at"]), counts
    )
    candidate_keys = top_df.select(
        explode(array("previous_at", "uploaded_at", "next_at")).alias("uploaded_at"),
        "id",
    )
    keyed_df = counts.withColumn(
        "standing", struct(bitwise_not("comics").alias("descending"), "id")
    )
    candidates = keyed_df.join(
        broadcast(candidate_keys), ["uploaded_at", "id"], "left_semi"
    ).groupBy("uploaded_at")
    boundaries = broadcast(
        materialize(
            candidates.agg(sort_array(collect_list("standing")).alias("ladder"))
        )
    )

    in_range_df = keyed_df.join(boundaries, "uploaded_at").filter(
        col("standing") <= element_at("ladder", -1)
    )
    bucket = F.size(
        F.filter("ladder", lambda boundary: boundary < col("standing"))
    ).alias("gap")
    rank = F.sum("count").over(Window.partitionBy("uploaded_at").orderBy("gap"))
    bucket_counts = (
        in_range_df.groupBy("uploaded_at", bucket).count().withColumn("place", rank)
    )
    return bucket_counts.join(boundaries, "uploaded_at").select(
        "uploaded_at", get("ladder", "gap")["id"].alias("id"), "place"
    )


def compute_rank_changes(characters: DataFrame, size: int = 100) -> DataFrame:
    """Return the ids in the top `size` by comics in a snapshot or the previous one, with exact ranks in both."""
    rank = col("place")
    previous_rank = col("previous_place")
    is_current = col("is_current")
    paired_ranks = (
        align_with_previous_snapshot(
            rank_top_candidates(get_comic_counts(characters), size), characters
        )
        .groupBy("uploaded_at", "id")
        .agg(
            F.max(when(is_current, rank)).alias("place"),
            F.max(when(~is_current, rank)).alias("previous_place"),
        )
    )
    rank_change = (
        when(previous_rank.isNull() | (previous_rank > size), "entered")
        .when(rank.isNull() | (rank > size), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return paired_ranks.filter(least(rank, previous_rank) <= size).withColumn(
        "move", rank_change
    )


def get_top_comic_gains(characters: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` ids with the largest increase between their earliest and latest non-null comic counts."""
    gains = (
        get_comic_counts(characters)
        .groupBy("id")
        .agg(
            min_by("comics", "uploaded_at").alias("first_count"),
            max_by("comics", "uploaded_at").alias("last_count"),
            (F.max("uploaded_at") - F.min("uploaded_at")).alias("seconds"),
        )
        .withColumn("gain", col("last_count") - col("first_count"))
        .filter(col("gain") > 0)
    )
    gain_per_day = col("gain").cast("double") * SECONDS_PER_DAY / col("seconds")
    ranked_df = top_k(gains, k, [desc("gain"), "id"])
    return ranked_df.select(
        "place",
        "id",
        "first_count",
        "last_count",
        "gain",
        gain_per_day.alias("gain_per_day"),
    )


def compute_distribution_drift(characters: DataFrame) -> DataFrame:
    """Compute the median and the Kolmogorov-Smirnov distance from the previous snapshot, per metric and snapshot."""
    group_keys = ["metric", "uploaded_at"]
    metrics_df = align_with_previous_snapshot(
        characters.unpivot("uploaded_at", list(COUNT_COLUMNS), "metric", "value"),
        characters,
    )
    # Keep nulls in the histogram with zero weight so that an all-null metric still produces a row.
    has_value = col("value").isNotNull()
    is_current = col("is_current")
    histogram = metrics_df.groupBy(*group_keys, "value").agg(
        count_if(has_value & is_current).alias("now"),
        count_if(has_value & ~is_current).alias("before"),
    )
    current_frequency = col("now")
    previous_frequency = col("before")
    cumulative_df = ordered_scan(
        histogram,
        per=group_keys,
        order=["value"],
        running={"now_up_to": current_frequency, "before_up_to": previous_frequency},
        overall={
            "value_count": current_frequency,
            "previous_count": previous_frequency,
        },
    )
    cdf_difference = F.abs(
        try_divide("now_up_to", "value_count")
        - try_divide("before_up_to", "previous_count")
    )
    reaches_median = (current_frequency > 0) & (
        col("now_up_to") * 2 >= col("value_count")
    )
    return cumulative_df.groupBy(*group_keys, "value_count").agg(
        F.min(when(reaches_median, col("value"))).alias("median"),
        F.max(cdf_difference).alias("distance"),
    )


def pinned_snapshot_leaders(
    spark: SparkSession, data_dir: str, moment: int = DEFAULT_AS_OF_TIME, k: int = 10
) -> DataFrame:
    """Return the top `k` characters for each count metric as of `moment`, to reproduce a past report."""
    return get_top_ids_by_metric(
        as_of(tables.silver_characters(spark, data_dir), moment), k
    )


def leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries, exits and rank changes in the top 100 between consecutive snapshots."""
    return compute_rank_changes(tables.silver_characters(spark, data_dir))


def fastest_growing_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 characters whose comic counts grew most over the stored history."""
    return get_top_comic_gains(tables.silver_characters(spark, data_dir))


def metric_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each count metric's distribution drift between snapshots. A spike suggests a bad fetch."""
    return compute_distribution_drift(tables.silver_characters(spark, data_dir))

"""Top-character totals, corrected for the data quality issues that gold inherits from uncleaned silver.

In gold, a duplicate character occupies two ranks, a renamed character has two rows, a duplicate
event is counted multiple times and reversed dates subtract days. This module corrects all four.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from castlake.functions.text import parse_id
from castlake.plans.lake import gold
from castlake.plans.views import deduplicate_characters
from castlake.sources import tables


def compute_deduplicated_totals(
    characters: DataFrame, events: DataFrame, k: int = gold.DEFAULT_TOP_K
) -> DataFrame:
    """Return the distinct event count and total event days for each snapshot's top `k` character ids.

    Each event counts once, using its longest duration; `undated_events` counts those with no non-negative duration.
    """
    top_characters = gold.get_top_characters(deduplicate_characters(characters), k)
    valid_duration = when(col("event_days") >= 0, col("event_days"))
    totals = (
        gold.get_top_character_entries(top_characters, events)
        .groupBy("uploaded_at", parse_id("character_id").alias("id"), "event_id")
        .agg(F.max(valid_duration).alias("days"))
        .groupBy("uploaded_at", "id")
        .agg(
            count("*").alias("events"),
            count_if(col("days").isNull()).alias("undated_events"),
            F.sum("days").alias("event_days"),
        )
    )
    metric_cols = [
        zeroifnull(name).alias(name)
        for name in ("events", "undated_events", "event_days")
    ]
    ranked_totals = top_characters.join(totals, ["uploaded_at", "id"], "left")
    return ranked_totals.select(
        "uploaded_at", "place", "id", "name", "comics_available", *metric_cols
    )


def corrected_leader_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten characters of each snapshot, counting each character and event once."""
    return compute_deduplicated_totals(
        tables.silver_characters(spark, data_dir), tables.silver_events(spark, data_dir)
    )

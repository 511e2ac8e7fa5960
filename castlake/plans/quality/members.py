"""Referential integrity and reconciliation checks between event members and the character table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from castlake.functions.text import normalize_name, id_to_string, is_null_or_empty
from castlake.operators.joins import null_safe_join
from castlake.plans.views import member_entries
from castlake.sources import tables


def find_unmatched_members(characters: DataFrame, events: DataFrame) -> DataFrame:
    """Return the member ids missing from their snapshot's characters, noting whether another snapshot has them."""
    join_keys = ["character_id", "uploaded_at"]
    known_ids = (
        characters.select(id_to_string("id").alias("character_id"), "uploaded_at")
        .dropna()
        .distinct()
    )
    # Nearly all entries match, so anti-join before the more expensive aggregation.
    unmatched = (
        null_safe_join(member_entries(events), known_ids, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("entries"),
            count_distinct("event_id").alias("events"),
            F.min("character_name").alias("member_name"),
        )
    )
    ever_listed = known_ids.select(
        "character_id", lit(True).alias("ever_listed")
    ).distinct()
    reason = (
        when(is_null_or_empty(col("character_id")), "no_id")
        .when(col("ever_listed"), "other_snapshot")
        .otherwise("never_listed")
    )
    return unmatched.join(ever_listed, "character_id", "left").select(
        "uploaded_at",
        "character_id",
        reason.alias("reason"),
        "entries",
        "events",
        "member_name",
    )


def resolve_ids_by_name(characters: DataFrame, events: DataFrame) -> DataFrame:
    """Match members without an id by normalized name, returning the candidate count and the id if it is unique."""
    normalized_name = normalize_name("name")
    name_lookup = (
        characters.filter(normalized_name != "")
        .groupBy("uploaded_at", normalized_name.alias("folded"))
        .agg(count_distinct("id").alias("candidates"), F.min("id").alias("id"))
    )
    members_without_id = (
        member_entries(events)
        .filter(
            is_null_or_empty(col("character_id")) & col("character_name").isNotNull()
        )
        .select("uploaded_at", "event_id", "character_name")
        .distinct()
    )
    normalized_members = members_without_id.withColumn(
        "folded", normalize_name("character_name")
    )
    return null_safe_join(
        normalized_members, name_lookup, ["folded", "uploaded_at"], "left"
    ).select(
        *members_without_id.columns,
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, id_to_string("id")).alias("character_id"),
    )


def find_event_count_mismatches(characters: DataFrame, events: DataFrame) -> DataFrame:
    """Return the characters whose reported event count is null or differs from the number of events listing them."""
    reported_counts = characters.groupBy(
        id_to_string("id").alias("character_id"), "uploaded_at"
    ).agg(F.min("id").alias("id"), F.max("events_available").alias("reported"))
    entries = member_entries(events)
    actual_counts = entries.groupBy("character_id", "uploaded_at").agg(
        count_distinct("event_id").alias("listed")
    )
    return (
        reported_counts.join(actual_counts, ["character_id", "uploaded_at"], "left")
        .select("uploaded_at", "id", "reported", zeroifnull("listed").alias("listed"))
        .withColumn("difference", col("reported") - col("listed"))
        .filter(~col("difference").eqNullSafe(0))
    )


def unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event members with no match in the same snapshot's character table."""
    return find_unmatched_members(
        tables.silver_characters(spark, data_dir), tables.silver_events(spark, data_dir)
    )


def repair_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ids by name for members whose link contained no id, where the match is unambiguous."""
    return resolve_ids_by_name(
        tables.silver_characters(spark, data_dir), tables.silver_events(spark, data_dir)
    )


def events_available_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and actual event counts for characters where the two differ."""
    return find_event_count_mismatches(
        tables.silver_characters(spark, data_dir), tables.silver_events(spark, data_dir)
    )

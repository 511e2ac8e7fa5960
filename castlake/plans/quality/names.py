"""Detect name inconsistencies that split one character into several or merge several into one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from castlake.functions.text import normalize_name, id_to_string
from castlake.operators.components import connected_components
from castlake.operators.joins import null_safe_join
from castlake.operators.similarity import one_edit_pairs
from castlake.plans.views import has_member_id, member_entries
from castlake.sources import tables
from castlake.sources.scratch import materialize

# The catalogue's placeholder for unnamed characters. Characters that share it are unrelated.
PLACEHOLDER_NAME = "unnamed bystander"


def find_name_conflicts(events: DataFrame) -> DataFrame:
    """Return the (member id, name) pairs that are not one-to-one within a snapshot."""
    named_entries = member_entries(events).filter(
        has_member_id() & col("character_name").isNotNull()
    )
    by_pair = named_entries.groupBy("uploaded_at", "character_id", "character_name")
    pairs = materialize(by_pair.agg(count("*").alias("entries")))
    most_common_name = min_by(
        "character_name", struct(-col("entries"), "character_name")
    )
    id_keys = ["character_id", "uploaded_at"]
    name_keys = ["character_name", "uploaded_at"]
    id_stats = pairs.groupBy(*id_keys).agg(
        count("*").alias("names_of_id"), most_common_name.alias("commonest")
    )
    name_stats = pairs.groupBy(*name_keys).agg(count("*").alias("ids_of_name"))
    return (
        null_safe_join(null_safe_join(pairs, id_stats, id_keys), name_stats, name_keys)
        .filter((col("names_of_id") > 1) | (col("ids_of_name") > 1))
        .withColumn("main_name", col("character_name") == col("commonest"))
        .drop("commonest")
    )


def find_near_duplicate_names(characters: DataFrame) -> DataFrame:
    """Return the pairs of names at edit distance 1, with the lowest id that ever used each name."""
    names = (
        characters.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )
    return one_edit_pairs(names, "name").select("name_a", "name_b", "id_a", "id_b")


def find_identity_clusters(characters: DataFrame, events: DataFrame) -> DataFrame:
    """Cluster the ids that are transitively linked by shared names, across all snapshots of both tables."""
    character_names = characters.select(
        id_to_string("id").alias("character_id"), "name"
    )
    member_names = (
        member_entries(events)
        .filter(has_member_id())
        .select("character_id", col("character_name").alias("name"))
    )
    aliases = (
        character_names.union(member_names)
        .distinct()
        .withColumn("name", normalize_name("name"))
    )
    return (
        connected_components(
            aliases.filter(~col("name").isin("", PLACEHOLDER_NAME)),
            "name",
            "character_id",
        )
        .filter(col("component_size") > 1)
        .withColumnsRenamed({"component": "cluster", "component_size": "cluster_size"})
    )


def character_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member ids with multiple names and names with multiple ids, which split or merge gold rows."""
    return find_name_conflicts(tables.silver_events(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character names that differ by a single typo, as candidates for merging."""
    return find_near_duplicate_names(tables.silver_characters(spark, data_dir))


def character_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of character ids linked by shared names, aliases and renames."""
    return find_identity_clusters(
        tables.silver_characters(spark, data_dir), tables.silver_events(spark, data_dir)
    )

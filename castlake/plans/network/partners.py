"""Character co-occurrence: frequent pairs and triples, top partners and similar casts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from castlake.operators import overlap
from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import top_k
from castlake.operators.similarity import similar_groups
from castlake.plans.network.graph import build_cast_graph, get_most_published_characters
from castlake.sources import tables

_OUTPUT_COLUMN_NAMES = {
    "a": "character_a",
    "b": "character_b",
    "c": "character_c",
    "shared": "shared_events",
}


def find_frequent_pairs(casts: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return the pairs that share at least `min_shared` events, with the Jaccard similarity of their event sets."""
    pairs = overlap.with_group_counts(overlap.frequent_pairs(casts, min_shared), casts)
    jaccard = col("shared") / (col("groups_a") + col("groups_b") - col("shared"))
    return pairs.select(
        "a", "b", "shared", jaccard.alias("jaccard")
    ).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def find_frequent_trios(casts: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return the triples sharing at least `min_shared` events; `cohesion` is 1 if a member has no other events."""
    triples = overlap.frequent_triples(casts, min_shared).withColumn(
        "cohesion", col("shared") / col("fewest_groups")
    )
    return triples.drop("fewest_groups").withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def find_top_partners(casts: DataFrame, leaders: DataFrame, k: int = 10) -> DataFrame:
    """Return each leader's `k` most frequent partners. Casts fan out once per leader rather than per member."""
    appearances = null_safe_join(casts, leaders, ["item"]).withColumnsRenamed(
        {"id": "leader_id", "item": "leader"}
    )
    shared_counts = (
        null_safe_join(casts, appearances, ["group"])
        .filter(col("item") != col("leader"))
        .groupBy("leader_id", "item")
        .agg(count("*").alias("shared_events"))
    )
    return (
        top_k(shared_counts, k, [desc("shared_events"), "item"], per=["leader_id"])
        .join(casts.groupBy("item").count(), "item")
        .withColumn("partner_share", col("shared_events") / col("count"))
        .select(
            "leader_id",
            "place",
            col("item").alias("partner_id"),
            "shared_events",
            "partner_share",
        )
    )


def find_similar_casts(
    casts: DataFrame, threshold: Fraction = Fraction(4, 5), min_members: int = 5
) -> DataFrame:
    """Return all pairs of events with at least `min_members` members whose casts meet the Jaccard `threshold`."""
    return similar_groups(casts, threshold, min_members).toDF(
        "event_a", "event_b", "shared_members", "jaccard"
    )


def co_appearance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges between characters who share at least two events."""
    return find_frequent_pairs(build_cast_graph(tables.silver_events(spark, data_dir)))


def top_character_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent partners of each of the ten most published characters."""
    leaders = get_most_published_characters(
        tables.silver_characters(spark, data_dir), 10
    )
    return find_top_partners(
        build_cast_graph(tables.silver_events(spark, data_dir)), leaders
    )


def frequent_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of three characters who appear together in at least five events."""
    return find_frequent_trios(build_cast_graph(tables.silver_events(spark, data_dir)))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of events with nearly identical casts, such as sequels and duplicate entries."""
    return find_similar_casts(build_cast_graph(tables.silver_events(spark, data_dir)))

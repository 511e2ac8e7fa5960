"""Recommend characters that may be missing from an event's cast.

Label propagation over the character-event graph clusters characters into hierarchical communities (teams),
from close partners up to a global team of all characters. A team's probability of containing the missing
member is its share of the cast, split among its absent members in proportion to their event counts.
Casts are never self-joined, so the cost is a few rows per membership regardless of cast size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, lit, pmod, sequence

from castlake.operators.communities import community_merges
from castlake.operators.components import relabel
from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import ordered_scan, with_row_numbers, top_k
from castlake.plans.network.graph import build_cast_graph
from castlake.sources import tables
from castlake.sources.scratch import materialize

# Team size grows roughly 3x per level.
TEAM_LEVELS = 3

_TEAM_KEY = ["level", "label"]
# Rankings are joined in blocks of this size so that each cast only reads the ranks it needs.
_RANKS_PER_BLOCK = 32


def _rank_block(rank: Column) -> Column:
    return floor((rank - 1) / _RANKS_PER_BLOCK)


def fit_teams(casts: DataFrame, levels: int = TEAM_LEVELS) -> DataFrame:
    """Assign each `item` to one team per level, keyed by `level` and `label`. Level 0 is a single global team.

    `events` is the member's event count, `rank` its rank in the team by that count, and `volume` the team total.
    """
    event_counts = casts.groupBy("item").agg(count("*").alias("events"))
    teams = event_counts.withColumns(
        {"level": lit(0), "label": lit(None).cast(casts.schema["item"].dataType)}
    )
    labelled = event_counts.withColumn("label", col("item"))
    for level, label_mapping in enumerate(
        community_merges(casts, levels=levels), start=1
    ):
        labelled = relabel(labelled, "label", label_mapping)
        teams = teams.unionByName(labelled.withColumn("level", lit(level)))
    teams = teams.withColumn("descending", -col("events"))
    ranked = ordered_scan(
        teams,
        _TEAM_KEY,
        ["descending", "item"],
        running={"rank": lit(1)},
        overall={"volume": col("events")},
    )
    return materialize(ranked.drop("descending"))


def recommend_members(teams: DataFrame, casts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` characters absent from each `group` of `casts`, as `candidate`, `score` and `place`.

    A character's score is its maximum probability across its teams. The result is exact despite pruning:
    if n members of a team are in the cast, anyone ranked after n + k is outranked by at least k absent
    members and can be skipped.
    """
    team_overlaps = (
        null_safe_join(casts, teams, ["item"])
        .groupBy("group", *_TEAM_KEY)
        .agg(
            count("*").alias("party"),
            (F.max("volume") - F.sum("events")).alias("absent_events"),
        )
    )
    cast_sizes = casts.groupBy("group").agg(count("*").alias("size"))
    max_rank = col("party") + k
    lookups = null_safe_join(
        team_overlaps.filter(col("absent_events") > 0), cast_sizes, ["group"]
    )
    lookups = lookups.withColumn(
        "block", explode(sequence(lit(0), _rank_block(max_rank)))
    )
    rankings = teams.withColumn("block", _rank_block(col("rank")))
    candidates = null_safe_join(lookups, rankings, [*_TEAM_KEY, "block"]).filter(
        col("rank") <= max_rank
    )
    probability = col("party") / col("size") * col("events") / col("absent_events")
    scores = candidates.groupBy("group", "item").agg(F.max(probability).alias("score"))
    non_members = scores.join(casts, ["group", "item"], "left_anti")
    return top_k(
        non_members, k, [desc("score"), "item"], per=["group"]
    ).withColumnRenamed("item", "candidate")


def mark_holdout_members(casts: DataFrame, min_members: int) -> DataFrame:
    """Flag one member as `hidden` in each cast of at least `min_members`, chosen deterministically by event id."""
    members = with_row_numbers(casts, ["group"], ["item"], "position", size="size")
    is_holdout = (col("size") >= min_members) & (
        col("position") - 1 == pmod("group", "size")
    )
    return members.select("group", "item", is_holdout.alias("hidden"))


def evaluate_recommendations(
    casts: DataFrame, k: int = 10, min_members: int = 4
) -> DataFrame:
    """Hold out one member per eligible cast, train on the rest, and flag matching recommendations as `hit`."""
    split = materialize(mark_holdout_members(casts, min_members))
    train_casts = split.filter("not hidden").select("group", "item")
    holdout = split.filter("hidden").select("group", col("item").alias("hidden_id"))
    test_casts = null_safe_join(
        train_casts, holdout.select("group"), ["group"], "left_semi"
    )
    return (
        recommend_members(fit_teams(train_casts), test_casts, k)
        .join(holdout, "group")
        .select(
            col("group").alias("event_id"),
            "place",
            "hidden_id",
            col("candidate").alias("character_id"),
            "score",
            (col("candidate") == col("hidden_id")).alias("hit"),
        )
    )


def cast_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten characters per event with at least four members, evaluated against a held-out member."""
    return evaluate_recommendations(
        build_cast_graph(tables.silver_events(spark, data_dir))
    )

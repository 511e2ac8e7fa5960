"""Exact mining of frequent item pairs and triples without enumerating all pairs in each group.

`memberships` is a materialised table of distinct `group` and `item` pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from castlake.operators.joins import null_safe_join, tiled_join
from castlake.operators.ranking import top_k
from castlake.sources.scratch import materialize


def frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return all item pairs `a` < `b` with at least `min_support` groups in common, and that count as `shared`.

    Uses prefix filtering with groups ordered by size. Each item's prefix excludes its
    `min_support - 1` largest groups, and a qualifying pair must still share a group that is in both
    prefixes. The largest groups therefore generate no candidate pairs, and a large group generates
    them only among items that also belong to enough larger groups. The excluded groups are then
    joined back to the memberships to complete each candidate pair's count.
    """
    if min_support < 2:
        raise ValueError(
            "min_shared must be at least 2; one shared group would pair up whole groups."
        )
    prefixes = materialize(_drop_largest_groups(memberships, min_support - 1))

    # A shared group that either item excluded is always excluded by the item with the lower cutoff.
    lower_prefixes = prefixes.withColumnsRenamed({"item": "lower", "cut": "lower_cut"})
    lower_cutoff = col("lower_cut")
    cutoff = col("cut")
    candidates = (
        tiled_join(lower_prefixes, prefixes.drop("set_aside"), ["group"])
        .filter(
            (lower_cutoff < cutoff)
            | ((lower_cutoff == cutoff) & (col("lower") < col("item")))
        )
        .groupBy("lower", "item", "set_aside")
        .agg(F.count("*").alias("met"))
    )
    excluded_groups = candidates.select(
        "lower", "item", "met", explode("set_aside").alias("group")
    )
    return (
        null_safe_join(
            excluded_groups,
            memberships.withColumn("found", lit(True)),
            ["group", "item"],
            "left",
        )
        .groupBy(
            least("lower", "item").alias("a"), greatest("lower", "item").alias("b")
        )
        .agg((F.max("met") + F.count("found")).alias("shared"))
        .filter(col("shared") >= min_support)
    )


def _drop_largest_groups(memberships: DataFrame, count: int) -> DataFrame:
    """Drop each item's `count` largest groups, recording them as `set_aside` and their minimum rank as `cut`."""
    group_sizes = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    ranked = null_safe_join(memberships, group_sizes, ["group"]).select(
        "group", "item", struct("size", "group").alias("rank")
    )
    largest_groups = (
        top_k(ranked, count, [desc("rank")], per=["item"])
        .groupBy("item")
        .agg(
            sort_array(collect_list("group")).alias("set_aside"),
            F.min("rank").alias("cut"),
        )
    )
    return (
        null_safe_join(ranked, largest_groups, ["item"])
        .filter(col("rank") < col("cut"))
        .drop("rank")
    )


def frequent_triples(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return all item triples `a` < `b` < `c` with at least `min_support` groups in common.

    Also returns `shared` and `fewest_groups`, the group count of the triple's least frequent item.
    Candidates are the triangles in the graph of frequent pairs. Edges are directed from the less frequent
    item to the more frequent one, so a hub has almost no outgoing edges to extend, and a candidate is
    verified against the groups of its least frequent item only.
    """
    pairs = with_group_counts(frequent_pairs(memberships, min_support), memberships)
    endpoints = [
        struct(col(f"groups_{side}").alias("groups"), col(side).alias("item"))
        for side in ("a", "b")
    ]
    src = least(*endpoints)
    dst = greatest(*endpoints)
    directed_edges = materialize(
        pairs.select(src["item"], dst["item"], src["groups"]).toDF(
            "first", "second", "fewest_groups"
        )
    )

    edges = directed_edges.select("first", "second")
    paths = null_safe_join(directed_edges, edges.toDF("second", "third"), ["second"])
    triangles = null_safe_join(
        paths, edges.toDF("first", "third"), ["first", "third"], "left_semi"
    )
    shared_groups = null_safe_join(
        triangles, memberships.withColumnRenamed("item", "first"), ["first"]
    )
    for item_col in ("second", "third"):
        shared_groups = null_safe_join(
            shared_groups,
            memberships.withColumnRenamed("item", item_col),
            ["group", item_col],
            "left_semi",
        )

    sorted_items = sort_array(array("first", "second", "third"))
    return (
        shared_groups.groupBy("first", "second", "third", "fewest_groups")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= min_support)
        .select(
            *(sorted_items[index].alias(name) for index, name in enumerate("abc")),
            "shared",
            "fewest_groups",
        )
    )


def with_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add `groups_a` and `groups_b`, the number of groups that each item of a pair belongs to."""
    counts = memberships.groupBy("item").count()
    for side in ("a", "b"):
        pairs = null_safe_join(pairs, counts.toDF(side, f"groups_{side}"), [side])
    return pairs

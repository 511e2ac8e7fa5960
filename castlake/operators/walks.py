"""Iterative algorithms on the bipartite graph in which items are connected through shared groups.

`memberships_df` must be a materialized table of distinct `group` and `item` pairs. Each iteration
propagates values from items to groups and back, so it costs one row per membership regardless of
group size. Breadth-first search and PageRank partition the memberships once by item and once by
group, then shuffle only their state, which is written to shared storage after each iteration.
"""

from functools import reduce
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from castlake.operators.joins import Resident, null_safe_join
from castlake.sources.scratch import materialize_with_metrics, release


def shortest_paths_from(memberships_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Run a breadth-first search from the `item`s in `sources_df`.

    Returns each reachable item with its distance as `hops` and its smallest predecessor as `via`.
    """
    null_item = lit(None).cast(memberships_df.schema["item"].dataType)
    frontier_df = (
        null_safe_join(memberships_df, sources_df, ["item"], "left_semi")
        .select("item", null_item.alias("via"))
        .distinct()
    )
    levels = []
    with Resident(memberships_df, "item") as by_item, Resident(
        memberships_df, "group"
    ) as by_group:
        for hops in count():
            frontier_df, metrics = materialize_with_metrics(
                frontier_df, items=F.count("*")
            )
            levels.append(frontier_df.select("item", lit(hops).alias("hops"), "via"))
            if not metrics["items"]:
                return reduce(DataFrame.union, levels)
            frontier_groups_df = (
                by_item.join(frontier_df.select("item"))
                .groupBy("group")
                .agg(F.min("item").alias("via"))
            )
            neighbours_df = (
                by_group.join(frontier_groups_df)
                .groupBy("item")
                .agg(F.min("via").alias("via"))
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            frontier_df = neighbours_df.join(
                _union_items(levels[-2:]), "item", "left_anti"
            )


def _union_items(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).select("item")


def dense_core(memberships_df: DataFrame, min_groups: int, min_items: int) -> DataFrame:
    """Find the largest subgraph where every item has at least `min_groups` groups and every group `min_items` items.

    Returns `core_groups` and `all_groups` for each item in this bipartite core. Items and groups
    below their minimum degree are pruned until none remain; each iteration reads only the
    memberships retained by the previous one.
    """

    def count_frequent_keys(df: DataFrame, key_col: str, min_degree: int) -> DataFrame:
        return df.groupBy(key_col).count().filter(col("count") >= min_degree)

    def prune_by_degree(df: DataFrame, key_col: str, min_degree: int) -> DataFrame:
        return null_safe_join(
            df,
            count_frequent_keys(df, key_col, min_degree).select(key_col),
            [key_col],
            "left_semi",
        )

    core_df = memberships_df.select("group", "item")
    previous_metrics = None
    for key_col, min_degree in cycle([("item", min_groups), ("group", min_items)]):
        pruned_df, metrics = materialize_with_metrics(
            prune_by_degree(core_df, key_col, min_degree), memberships=F.count("*")
        )
        release(core_df)
        if metrics == previous_metrics:
            break
        core_df, previous_metrics = pruned_df, metrics
    total_degrees_df = count_frequent_keys(memberships_df, "item", min_groups).toDF(
        "item", "all_groups"
    )
    return (
        count_frequent_keys(pruned_df, "item", min_groups)
        .toDF("item", "core_groups")
        .join(total_degrees_df, "item")
    )


def pagerank(
    memberships_df: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each item's degree as `groups` and its PageRank `score` for an item-group-item random walk.

    The relative error of every score is at most `tolerance`. The walk is reversible and has no
    negative eigenvalues, which allows Chebyshev acceleration (Golub and Varga, 1961): each estimate
    is extrapolated from the previous two. At the default damping, the error then shrinks by a
    factor of 0.44 per iteration instead of 0.85.
    """
    degrees_df, totals = materialize_with_metrics(
        memberships_df.groupBy("item").agg(F.count("*").alias("groups")),
        items=F.count("*"),
        memberships=F.sum("groups"),
    )
    if not totals["items"]:
        return degrees_df.withColumn("score", lit(0.0))
    teleport_prob = (1 - damping) / totals["items"]
    degree, estimate, previous_estimate, score = map(
        col, ("groups", "guess", "earlier", "score")
    )
    initial_estimate = teleport_prob + damping * degree / totals["memberships"]
    state_df = degrees_df.withColumns(
        {"guess": initial_estimate, "earlier": initial_estimate}
    )

    step_size = 2 / (2 - damping)
    spectral_radius = damping / (2 - damping)
    momentum = 1.0
    materialized_dfs = []
    with Resident(memberships_df, "item") as by_item, Resident(
        memberships_df, "group"
    ) as by_group:
        for iteration in count():
            propagated_df = propagate_scores(
                by_item,
                by_group,
                state_df.select("item", (estimate / degree).alias("share")),
            )
            scores_df = propagated_df.select(
                "item", (teleport_prob + damping * col("share")).alias("score")
            )
            state_df, metrics = materialize_with_metrics(
                state_df.join(scores_df, "item"),
                largest_change=F.max(F.abs(score - estimate) / degree),
                least_score=F.min(score / degree),
            )
            release(*materialized_dfs)
            materialized_dfs = [state_df]
            # Each iteration averages the degree-normalized scores, so this bounds the degree-normalized error.
            error_bound = metrics["largest_change"] * damping / (1 - damping)
            if error_bound <= tolerance * (metrics["least_score"] - error_bound):
                return state_df.select("item", "groups", "score")
            next_estimate = previous_estimate + momentum * (
                estimate + step_size * (score - estimate) - previous_estimate
            )
            state_df = state_df.select(
                "item",
                "groups",
                next_estimate.alias("guess"),
                estimate.alias("earlier"),
            )
            momentum = 1 / (
                1 - spectral_radius**2 * (momentum / 4 if iteration else 1 / 2)
            )


def propagate_scores(
    by_item: Resident, by_group: Resident, contributions_df: DataFrame
) -> DataFrame:
    """Average the items' `share` values within each group, then sum those averages over each item's groups."""
    group_averages_df = (
        by_item.join(contributions_df).groupBy("group").agg(avg("share").alias("share"))
    )
    return (
        by_group.join(group_averages_df)
        .groupBy("item")
        .agg(F.sum("share").alias("share"))
    )

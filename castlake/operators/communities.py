"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Every pair of items in a group of size n is connected by an edge of weight 1 / (n - 1), but these edges are
never materialised. Labels propagate from items to groups and back, costing a few rows per membership. Every
pass joins the memberships again, so all joins are shuffle joins and the tables stay on the executors.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from castlake.operators.components import compose_labels
from castlake.operators.joins import null_safe_shuffle_join
from castlake.operators.ranking import top_k
from castlake.sources.scratch import materialize, materialize_with_metrics, release

CANDIDATES_PER_GROUP = 16

# Weights are scaled by this factor to integers. Their sums are exact, so the result doesn't depend on partitioning.
_WEIGHT_SCALE = 2**20
_EPSILON = 1e-9


def modularity_communities(
    memberships: DataFrame, nominees: int = CANDIDATES_PER_GROUP
) -> DataFrame:
    """Assign a community `label` to each `item`, returned as `node`. No merge of two communities raises modularity."""
    initial_labels = memberships.select(
        col("item").alias("node"), col("item").alias("label")
    ).distinct()
    return compose_labels(
        [
            mapping.hint("merge")
            for mapping in (initial_labels, *community_merges(memberships, nominees))
        ]
    )


def community_merges(
    memberships: DataFrame,
    nominees: int = CANDIDATES_PER_GROUP,
    levels: float = math.inf,
) -> list[DataFrame]:
    """Return one `node` to `label` mapping per level, given a materialised table of distinct `group` and `item` pairs.

    Each group proposes the communities that are most concentrated in it as candidates, and each node moves to
    the candidate with the highest modularity gain. After two such passes the communities become the nodes of a
    coarser graph, and groups that lie within one community are dropped. A node missing from a mapping is unchanged.

    `nominees`, the initial number of candidates per group, only controls the cost of a pass. It grows as the graph
    shrinks or when no node moves, and the search ends only when no node moves even though every group has proposed
    all of its nodes. To get smaller communities, limit the number of `levels`.
    """
    group_sizes = (
        memberships.groupBy("group")
        .agg((count("*") - 1).alias("partners"))
        .filter(col("partners") > 0)
    )
    edge_weights = group_sizes.withColumn("unit", ceil(_WEIGHT_SCALE / col("partners")))
    weighted = null_safe_shuffle_join(memberships, edge_weights, ["group"])
    strength = F.sum(col("unit") * col("partners"))
    incidence, graph_metrics = materialize_with_metrics(
        weighted.withColumnRenamed("item", "node").withColumn("seats", lit(1)),
        rows=count("*"),
        weight=strength,
    )
    nodes = materialize(incidence.groupBy("node").agg(strength.alias("strength")))
    total_weight = graph_metrics["weight"]
    candidate_budget = nominees * graph_metrics["rows"]
    merges = []
    moved_count = count_if(col("label") != col("node"))
    while graph_metrics["rows"] and len(merges) < levels:
        nominees = min(candidate_budget // graph_metrics["rows"], graph_metrics["rows"])
        run_pass = partial(_move_nodes, incidence, total_weight, nominees)
        upward_state = materialize(
            run_pass(nodes.withColumn("label", col("node")), upwards=True)
        )
        state, move_metrics = materialize_with_metrics(
            run_pass(upward_state, upwards=False), moved=moved_count
        )
        release(upward_state)
        if move_metrics["moved"]:
            merges.append(state.select("node", "label"))
            nodes = state.groupBy(col("label").alias("node")).agg(
                F.sum("strength").alias("strength")
            )
            remaining = _aggregate_by_community(incidence, merges[-1])
        else:
            release(state)
            if (
                incidence.groupBy("group")
                .count()
                .filter(col("count") > nominees)
                .isEmpty()
            ):
                break
            candidate_budget = 2 * candidate_budget
            remaining = _filter_merge_candidates(incidence, nodes, total_weight)
        previous_incidence, (incidence, graph_metrics) = (
            incidence,
            materialize_with_metrics(remaining, rows=count("*")),
        )
        release(previous_incidence)
    release(incidence)
    return merges


def _move_nodes(
    seats: DataFrame, total_weight: int, nominees: int, state: DataFrame, upwards: bool
) -> DataFrame:
    """Move all nodes in parallel, either only to larger communities or only to smaller ones, to prevent swaps.

    `seats` is the node-group incidence table, and its `seats` column counts a node's items in a group. `tie` is the
    total weight of a node's edges into a `target` community, and `volume` is the total strength of a community's
    nodes. Nodes without groups have converged and are dropped.
    """
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    labelled = null_safe_shuffle_join(
        seats, null_safe_shuffle_join(state, volumes, ["label"]), ["node"]
    )
    community_counts = labelled.groupBy("group", "label", "volume").agg(
        F.sum("seats").alias("party")
    )
    top_communities = top_k(
        community_counts,
        nominees,
        [(col("party") / col("volume")).desc(), _standing().desc()],
        per=["group"],
    )
    candidates = top_communities.select("group", "party", _standing().alias("target"))

    is_current = col("target.label") == col("label")
    internal_edges = null_safe_shuffle_join(
        labelled, community_counts.drop("volume"), ["group", "label"]
    )
    internal_edges = internal_edges.withColumns(
        {"party": col("party") - col("seats"), "target": _standing()}
    )
    edges = (
        null_safe_shuffle_join(labelled, candidates, ["group"])
        .filter(~is_current)
        .unionByName(internal_edges)
    )
    node_cols = ["node", "strength", "label", "volume"]
    target_weights = edges.groupBy(*node_cols, "target").agg(
        F.sum(col("seats") * col("party") * col("unit")).alias("tie")
    )

    volume_without_node = col("target.volume") - when(
        is_current, col("strength")
    ).otherwise(0)
    gain = col("tie") - col("strength") * (volume_without_node / total_weight)
    best_moves = target_weights.groupBy(*node_cols).agg(
        max_by("target", struct(gain, is_current, "target")).alias("best")
    )
    new_label = when(
        (col("best") > _standing()) == upwards, col("best.label")
    ).otherwise(col("label"))
    return best_moves.select("node", "strength", new_label.alias("label"))


def _standing() -> Column:
    """Return a sort key that orders communities by volume and breaks ties by a hash of the label."""
    return struct("volume", xxhash64("label").alias("draw"), "label")


def _aggregate_by_community(seats: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = null_safe_shuffle_join(seats, labels, ["node"])
    grouped = labelled.groupBy("group", col("label").alias("node"), "partners", "unit")
    return grouped.agg(F.sum("seats").alias("seats")).filter(
        col("seats") <= col("partners")
    )


def _filter_merge_candidates(
    seats: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Keep the incidence rows of nodes for which a merge could still increase modularity.

    The upper bound assumes that a single neighbour is the most concentrated other node in all of a node's groups.
    If even that yields no gain, the node is pruned permanently, because a merged node is never more concentrated
    than its parts.
    """
    concentrations = null_safe_shuffle_join(seats, nodes, ["node"]).withColumn(
        "concentration", col("seats") / col("strength")
    )
    top_two = (
        top_k(concentrations, 2, [desc("concentration")], per=["group"])
        .groupBy("group")
        .agg(
            F.max("concentration").alias("first"),
            zeroifnull(F.max(when(col("place") == 2, col("concentration")))).alias(
                "second"
            ),
        )
    )
    max_other = when(col("concentration") == col("first"), col("second")).otherwise(
        col("first")
    )
    upper_bound = F.sum(col("concentration") * col("unit") * max_other) * total_weight
    node_bounds = (
        null_safe_shuffle_join(concentrations, top_two, ["group"])
        .groupBy("node")
        .agg(upper_bound.alias("over_chance"))
    )
    candidate_nodes = node_bounds.filter(col("over_chance") > 1 - _EPSILON).select(
        "node"
    )
    return null_safe_shuffle_join(seats, candidate_nodes, ["node"], "left_semi")

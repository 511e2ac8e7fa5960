"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from castlake.operators.joins import null_safe_join
from castlake.sources.scratch import materialize, materialize_with_metrics, release

# Reusing a seed for several steps keeps priorities stable, so a merged hub can absorb all its neighbours at once.
_STEPS_PER_SEED = 4


def connected_components(
    memberships: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return each item's `component` (the smallest item reachable through shared groups) and `component_size`.

    Each group is modelled as a star rather than a clique. In each step, every node merges into the
    neighbour with the lowest random priority. This shrinks the graph by a constant factor, so even
    a long chain converges in a logarithmic number of steps.
    """
    memberships = materialize(
        memberships.select(col(group_col).alias("group"), col(item_col).alias("node"))
    )
    star_centres = memberships.groupBy("group").agg(
        _min_by_hash("node", 0).alias("other")
    )
    edges = null_safe_join(memberships, star_centres, ["group"])

    mappings, materialized_edges = [], []
    while True:
        edges, metrics = materialize_with_metrics(
            _deduplicate_edges(edges), edges=count("*")
        )
        materialized_edges.append(edges)
        if not metrics["edges"]:
            break
        # Pair each endpoint with itself as well as its neighbour, so a node can keep its own label.
        endpoints = edges.select(array("node", "other").alias("ends"))
        neighbours = endpoints.withColumn("node", explode("ends")).withColumn(
            "other", explode("ends")
        )
        seed = len(mappings) // _STEPS_PER_SEED
        mapping = neighbours.groupBy("node").agg(
            _min_by_hash("other", seed).alias("label")
        )
        mappings.append(mapping)
        edges = relabel(relabel(edges, "node", mapping), "other", mapping)

    initial_labels = memberships.select("node", col("node").alias("label")).distinct()
    labels = materialize(compose_labels([initial_labels, *mappings]))
    release(memberships, *materialized_edges)
    return label_by_min_node(labels, "component").withColumnRenamed("node", item_col)


def compose_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive `node` to `label` mappings, in reverse order so that the smallest are joined first."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = relabel(mapping, "label", labels)
    return labels


def label_by_min_node(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace each arbitrary `label` with its smallest node as `output_col`, and add the node count per label."""
    label_stats = labels.groupBy("label").agg(
        F.min("node").alias(output_col), count("*").alias(f"{output_col}_size")
    )
    return null_safe_join(labels, label_stats, ["label"]).drop("label")


def _min_by_hash(node_col: str, seed: int) -> Column:
    return min_by(node_col, struct(xxhash64(lit(seed), node_col), node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("node") != col("other"))
    return non_loop_edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` through the `node` to `label` mapping in `labels`, leaving unmatched values unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    return (
        null_safe_join(df, mapping, [column], "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )

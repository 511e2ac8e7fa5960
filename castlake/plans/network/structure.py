"""Graph structure: connected components, communities, shortest paths, centrality and the dense core."""

from pyspark.sql import DataFrame, SparkSession

from castlake.operators.communities import modularity_communities
from castlake.operators.components import connected_components, label_by_min_node
from castlake.operators.walks import dense_core, shortest_paths_from, pagerank
from castlake.plans.network.graph import build_cast_graph, get_most_published_characters
from castlake.plans.views import get_current_casts
from castlake.sources import tables
from castlake.sources.scratch import materialize


def detect_communities(casts: DataFrame) -> DataFrame:
    """Return each member's `community`, labelled by its minimum member id, and `community_size`.

    Edge weights decrease with cast size, so a very large crossover event does not merge communities.
    """
    labels = materialize(modularity_communities(casts))
    return label_by_min_node(labels, "community").withColumnRenamed(
        "node", "character_id"
    )


def compute_shortest_paths(casts: DataFrame, source: DataFrame) -> DataFrame:
    """Return each member's `hops` from the source and its predecessor as `via`; both are null if unreachable."""
    paths = shortest_paths_from(casts, source.select("item"))
    return (
        casts.select("item")
        .distinct()
        .join(paths, "item", "left")
        .withColumnRenamed("item", "character_id")
    )


def character_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of characters linked by shared events."""
    return connected_components(
        get_current_casts(tables.silver_events(spark, data_dir)),
        "event_id",
        "character_id",
    )


def character_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities of characters who mostly appear with each other."""
    return detect_communities(build_cast_graph(tables.silver_events(spark, data_dir)))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's distance from the most published character, counting one hop per shared event."""
    source = get_most_published_characters(tables.silver_characters(spark, data_dir), 1)
    return compute_shortest_paths(
        build_cast_graph(tables.silver_events(spark, data_dir)), source
    )


def character_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's PageRank centrality in the bipartite graph of events and their members."""
    return pagerank(build_cast_graph(tables.silver_events(spark, data_dir))).toDF(
        "character_id", "events", "score"
    )


def core_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bipartite 4-core: characters in at least four events that each have at least four such characters."""
    core = dense_core(
        build_cast_graph(tables.silver_events(spark, data_dir)),
        min_groups=4,
        min_items=4,
    )
    return core.toDF("character_id", "core_events", "all_events")

"""Topic modelling of event descriptions with spherical k-means on weighted words (Dhillon and Modha, 2001).

The model is a table with one row per word, joined to the descriptions on each iteration. The vocabulary
is not capped by word frequency, and only per-topic aggregates are collected to the driver.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import top_k
from castlake.plans.views import current_rows
from castlake.sources import tables
from castlake.sources.scratch import materialize, materialize_with_metrics, release

_MARKUP_PATTERN = r"</?[A-Za-z][^<>]*>|&#?\w+;"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"

# Over-cluster initially so that small topics have a chance to get their own cluster.
_CLUSTERS_PER_TOPIC = 3


def tokenize_descriptions(events: DataFrame) -> DataFrame:
    """Tokenize each current event's longest description into distinct lowercase `words`, stripping markup."""
    description = max_by("description", struct(length("description"), "description"))
    plain_text = lower(
        regexp_replace(coalesce(description, lit("")), _MARKUP_PATTERN, " ")
    )
    words = array_distinct(regexp_extract_all(plain_text, lit(_WORD_PATTERN), 0))
    return (
        current_rows(events)
        .groupBy(col("id").alias("event_id"))
        .agg(words.alias("words"))
    )


def compute_word_weights(documents: DataFrame, num_documents: int) -> DataFrame:
    """Compute the `weight` of each `word` per `event_id`, L2-normalized within each description.

    Weights are based on inverse document frequency, so no language-specific stop-word list is needed.
    Words that occur in every description or in only one carry no similarity signal and are dropped.
    """
    words = documents.select("event_id", explode("words").alias("word"))
    weight = log(num_documents / col("count")) * (1 - 1 / col("count"))
    vocabulary = (
        words.groupBy("word")
        .count()
        .select("word", weight.alias("weight"))
        .filter(col("weight") > 0)
    )
    weighted = null_safe_join(words, vocabulary, ["word"])
    norms = weighted.groupBy("event_id").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    return null_safe_join(weighted, norms, ["event_id"]).selectExpr(
        "event_id", "word", "weight / length as weight"
    )


def assign_topics(
    events: DataFrame,
    k: int = 10,
    num_top_words: int = 8,
    initial_iterations: int = 5,
    final_iterations: int = 2,
) -> DataFrame:
    """Return each current event's `topic`, its cosine similarity to it as `weight`, and the topic's `top_words`.

    All three are null if the description has no word with a positive weight. Events are over-clustered for
    `initial_iterations`, then the clusters are merged into `k` topics and refined for `final_iterations`.
    """
    documents, metrics = materialize_with_metrics(
        tokenize_descriptions(events), described=count_if(size("words") > 0)
    )
    word_weights = materialize(compute_word_weights(documents, metrics["described"]))
    num_clusters = _CLUSTERS_PER_TOPIC * k
    assignments = documents.select(
        "event_id", pmod(xxhash64("event_id"), lit(num_clusters)).alias("topic")
    )
    for _ in range(initial_iterations):
        assignments = _reassign_topics(word_weights, assignments, num_clusters)
    cluster_to_topic = _merge_clusters(
        _compute_centroids(word_weights, assignments, num_clusters), num_clusters, k
    )
    assignments = assignments.withColumn(
        "topic", get(lit(cluster_to_topic), col("topic").cast("int"))
    )
    for _ in range(final_iterations):
        assignments = _reassign_topics(word_weights, assignments, k)

    topic_words = (
        _compute_centroids(word_weights, assignments, k)
        .select("word", posexplode("sums").alias("topic", "share"))
        .filter("share > 0")
    )
    words_by_topic = top_k(
        topic_words, num_top_words, [desc("share"), "word"], per=["topic"]
    ).groupBy("topic")
    top_words = words_by_topic.agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
    )
    labelled = documents.join(assignments, "event_id", "left").join(
        broadcast(top_words), "topic", "left"
    )
    return labelled.select("event_id", "topic", "weight", "top_words")


def _join_topic_assignments(
    word_weights: DataFrame, assignments: DataFrame
) -> DataFrame:
    return null_safe_join(
        word_weights, assignments.select("event_id", "topic"), ["event_id"]
    )


def _build_topic_array(template: str, num_topics: int) -> Column:
    """Build an array column with one SQL expression per topic, substituting the topic index for {topic}."""
    return expr(
        f"array({', '.join(template.format(topic=topic) for topic in range(num_topics))})"
    )


def _compute_centroids(
    word_weights: DataFrame, assignments: DataFrame, num_topics: int
) -> DataFrame:
    """Return unnormalized centroids: one row per `word`, with its total weight per topic in the `sums` array."""
    sums = _build_topic_array("sum(if(topic = {topic}, weight, 0))", num_topics)
    return (
        _join_topic_assignments(word_weights, assignments)
        .groupBy("word")
        .agg(sums.alias("sums"))
    )


def _reassign_topics(
    word_weights: DataFrame, assignments: DataFrame, num_topics: int
) -> DataFrame:
    """Assign each event to the nearest centroid by cosine similarity, and release the previous assignments.

    Each event is excluded from its own centroid; otherwise its rare words would keep it in its initial cluster.
    """
    squared_norm_exprs = {
        f"square_{topic}": expr(f"sum(pow(sums[{topic}], 2))")
        for topic in range(num_topics)
    }
    centroids, metrics = materialize_with_metrics(
        _compute_centroids(word_weights, assignments, num_topics), **squared_norm_exprs
    )
    dot_products = _build_topic_array("sum(weight * sums[{topic}])", num_topics).alias(
        "products"
    )
    scored = (
        null_safe_join(
            _join_topic_assignments(word_weights, assignments), centroids, ["word"]
        )
        .groupBy("event_id", "topic")
        .agg(dot_products)
    )

    def score_topic(dot_product: Column, topic: Column) -> Column:
        is_assigned = (topic == col("topic")).cast("int")
        squared_norm = get(
            lit(np.array([metrics[name] or 0.0 for name in squared_norm_exprs])), topic
        ) - is_assigned * (2 * dot_product - 1)
        cosine = (dot_product - is_assigned) / sqrt(greatest(squared_norm, lit(1e-6)))
        return struct(cosine.alias("weight"), topic.alias("topic"))

    best_topics = scored.select(
        "event_id", array_max(transform("products", score_topic)).alias("best")
    )
    new_assignments = materialize(
        best_topics.select("event_id", "best.topic", "best.weight")
    )
    release(centroids, assignments)
    return new_assignments


def _merge_clusters(centroids: DataFrame, num_clusters: int, k: int) -> list[int]:
    """Map each cluster to one of `k` topics by repeatedly merging the pair that loses the least coherence."""
    dot_products = _build_topic_array("sum(share * sums[{topic}])", num_clusters)
    gram = np.zeros((num_clusters, num_clusters))
    topic_words = centroids.select(
        "sums", posexplode("sums").alias("topic", "share")
    ).filter("share > 0")
    for topic, row in topic_words.groupBy("topic").agg(dot_products).collect():
        gram[topic] = row

    def coherence(group: tuple[int, ...]) -> float:
        return np.sqrt(gram[np.ix_(group, group)].sum())

    groups = [(cluster,) for cluster in range(num_clusters)]
    while len(groups) > k:
        best_pair = min(
            combinations(groups, 2),
            key=lambda pair: sum(map(coherence, pair)) - coherence(pair[0] + pair[1]),
        )
        groups = [group for group in groups if group not in best_pair] + [
            best_pair[0] + best_pair[1]
        ]
    return [
        next(topic for topic, group in enumerate(groups) if cluster in group)
        for cluster in range(num_clusters)
    ]


def event_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to the descriptions, and return each event's main topic with that topic's top words."""
    return assign_topics(tables.silver_events(spark, data_dir))

"""Exact top-k maximum inner product search, using cover trees over both the queries and the data."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    forall,
    length,
    lit,
    transform,
    when,
)

from castlake.llm.batches import (
    iter_rows,
    map_batches,
    materialize_wide,
    cell_to_numpy,
    iter_query_blocks,
    to_wide_row,
)
from castlake.llm.cover_tree import NODE, CoverTree, TopKSearch
from castlake.operators.ranking import top_k
from castlake.sources.scratch import (
    empty,
    materialize,
    materialize_with_metrics,
    release,
)

TREE_ROWS = 8192
LEAF_SIZE = 256
BLOCK_BYTES = 32 * 2**20

_MAX_SQUARED_NORM = 9e18
_TREE_SCHEMA = "ids binary, points binary, nodes binary"
_MATCH_SCHEMA = "query long, query_id long, id long, score long"


def quantize_vector(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null if any component is null or not finite."""
    double_vector = vector.cast("array<double>")
    is_finite = forall(double_vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite, transform(double_vector, lambda value: floor(value * scale)))


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    tree_rows: int = TREE_ROWS,
    leaf_size: int = LEAF_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` data rows by inner product for each query row: `query_id`, 1-based `rank`, `id`, `score`.

    Both inputs need an `id` and an integer `vector`. Ties are broken by the smaller id, and rows with the query's
    own id are excluded. Duplicate rows count separately. Shorter vectors are zero-padded. A row is skipped
    if its id, its vector or any component is null, or if its squared norm is too large for a 64-bit integer.

    The data is indexed within its existing partitions and never shuffled. Query trees are broadcast in blocks
    of `block_bytes`, and each task emits only its local top `k` per query.
    """
    spark = data.sparkSession
    build_trees = partial(_build_trees, tree_rows, leaf_size)
    data_trees = materialize_wide(
        map_batches(_filter_valid_vectors(data), build_trees, _TREE_SCHEMA)
    )
    valid_queries, metrics = materialize_with_metrics(
        _filter_valid_vectors(queries), rows=count("*")
    )
    query_trees = map_batches(
        valid_queries.repartition(metrics["rows"] // tree_rows + 1),
        build_trees,
        _TREE_SCHEMA,
    )

    results = [empty(spark, "query_id long, rank int, id long, score long")]
    for block in iter_query_blocks(
        query_trees, sum(map(length, query_trees.columns)), block_bytes
    ):
        query_broadcast = spark.sparkContext.broadcast(block)
        candidates_df = map_batches(
            data_trees, partial(_search_partition, query_broadcast, k), _MATCH_SCHEMA
        )
        top_k_df = top_k(candidates_df, k, [desc("score"), "id"], per=["query"])
        results.append(
            materialize(
                top_k_df.select("query_id", col("place").alias("rank"), "id", "score")
            )
        )
        query_broadcast.destroy()
    release(data_trees, valid_queries)
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("id").cast("long").alias("id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    return typed_df.filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _build_trees(
    tree_rows: int, leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), tree_rows):
            rows = batch.slice(start, tree_rows)
            lengths = rows["vector"].value_lengths().to_numpy()
            points = np.zeros((len(rows), lengths.max()), np.int64)
            points[np.arange(points.shape[1]) < lengths[:, None]] = (
                rows["vector"].flatten().to_numpy()
            )
            tree = CoverTree.build(rows["id"].to_numpy(), points, leaf_size)
            yield to_wide_row(ids=tree.ids, points=tree.points, nodes=tree.nodes)


def _deserialize_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    for row in iter_rows(batches):
        ids = cell_to_numpy(row["ids"], np.int64)
        points = cell_to_numpy(row["points"], np.int64)
        yield CoverTree(
            ids, points.reshape(len(ids), -1), cell_to_numpy(row["nodes"], NODE)
        )


def _search_partition(
    visiting: Broadcast, k: int, forest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    searches = [
        TopKSearch(query_tree, k)
        for query_tree in _deserialize_trees(visiting.value.to_batches())
    ]
    for data_tree in _deserialize_trees(forest):
        for search in searches:
            search.visit(data_tree)
    query_offset = 0
    for search in searches:
        rows, slots = np.nonzero(search.found)
        matches = [search.ids[rows, slots], search.scores[rows, slots]]
        columns = [query_offset + rows, search.queries.ids[rows], *matches]
        yield pa.record_batch(columns, ["query", "query_id", "id", "score"])
        query_offset += len(search.queries.ids)

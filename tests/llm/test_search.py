from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from castlake.llm import search
from castlake.llm.cover_tree import CoverTree, TopKSearch
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "id long, vector array<long>"


def make_clustered_vectors(seed, n_points):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (30, 4))
    return centres[rng.integers(0, 30, n_points)] + rng.integers(-9, 9, (n_points, 4))


def reference_top_k(queries, data, k):
    results = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), data_id)
            for data_id, vector in data
            if data_id != query_id
        ]
        results.update(
            (query_id, rank, data_id, -score)
            for rank, (score, data_id) in enumerate(sorted(scored)[:k], 1)
        )
    return results


def test_cover_tree_satisfies_covering_and_partition_invariants():
    tree = CoverTree.build(
        np.arange(3000), make_clustered_vectors(0, 3000), leaf_size=16
    )
    assert sorted(tree.ids) == list(range(3000))
    for node_id, node in enumerate(tree.nodes):
        assert (
            np.linalg.norm(
                tree.real[tree.span(node_id)] - tree.real[node["centre"]], axis=1
            ).max()
            <= node["radius"]
        )
        children = tree.nodes[tree.below(node_id)]
        assert [*children["start"], node["end"]] == [node["start"], *children["end"]]
        assert node["children"] or node["end"] - node["start"] <= 16


def test_search_is_exact_and_prunes_most_clustered_data():
    data = make_clustered_vectors(1, 5000)
    queries = make_clustered_vectors(2, 600)
    top_k = TopKSearch(CoverTree.build(-1 - np.arange(600), queries, 16), k=5)
    top_k.visit(CoverTree.build(np.arange(5000), data, 16))
    scores = top_k.queries.points @ data.T
    assert (top_k.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert top_k.products < 0.25 * scores.size


@pytest.mark.parametrize(
    "settings", [{}, {"tree_rows": 16, "leaf_size": 2, "block_bytes": 3000}]
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, settings):
    small_vectors = np.random.default_rng(3).integers(-2, 3, (200, 3)).tolist()
    valid_rows = [
        *enumerate(small_vectors),
        *((300 + i, [2, 2, 2]) for i in range(100)),
        (0, small_vectors[0]),
        (0, [1, 0, 0]),
    ]
    valid_rows += [
        (500, []),
        (510, [0, 0, 0]),
        (520, [1, 1, 1, 9]),
        (530, [2**31 + 1, 1]),
        (540, [2**31 + 3, -1]),
    ]
    invalid_rows = [
        (600, None),
        (610, [1, None, 1]),
        (None, [9, 9, 9]),
        (620, [2**40, 0, 0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA).coalesce(3)
    )
    result = search.top_k_inner_products(
        vectors.filter("id % 10 = 0"), vectors, 5, **settings
    )
    assert Counter(map(tuple, result.collect())) == reference_top_k(
        [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 5
    )


@pytest.mark.parametrize(("n_queries", "n_data"), [(0, 3), (1, 0), (1, 1), (2, 3)])
def test_fewer_than_k_candidates(spark, n_queries, n_data):
    rows = [(1, [1]), (2, [-1]), (3, [2])]
    queries, data = (
        spark.createDataFrame(rows[:size], VECTOR_SCHEMA)
        for size in (n_queries, n_data)
    )
    result = search.top_k_inner_products(queries, data, 5)
    assert Counter(map(tuple, result.collect())) == reference_top_k(
        rows[:n_queries], rows[:n_data], 5
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    result = spark.createDataFrame(rows, "embedding array<float>").select(
        search.quantize_vector(col("embedding"), 256)
    )
    assert [vector for (vector,) in result.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]

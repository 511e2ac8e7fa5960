"""Test the generic operators against brute-force results on small random tables with a hot key."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col

from castlake.operators.intervals import merge_intervals
from castlake.operators.joins import null_safe_join, tiled_join
from castlake.operators.overlap import frequent_pairs, frequent_triples
from castlake.operators.ranking import ordered_scan
from castlake.operators.sequences import explode_range, fill_gaps
from castlake.operators.similarity import one_edit_pairs, similar_groups
from castlake.operators.snapshots import as_of
from tests.compare import assert_rows_equal, create_df, memberships, settings

MANY_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "9",
}


@pytest.fixture(scope="module")
def groups() -> dict[int, set[str]]:
    """Return overlapping groups of varying size, with a hub item in about half and many exact duplicates."""
    rng = Random(2)
    items = [f"i{i}" for i in range(14)]
    random_groups = [
        set(rng.sample(items, rng.randint(1, 9))) | rng.choice([set(), {"hub"}])
        for _ in range(60)
    ]
    return dict(
        enumerate([*random_groups, set(items), *[set(items[:5])] * 6, set(items[:6])])
    )


def test_null_safe_join_matches_null_keys(spark):
    df = create_df(spark, "key int", [(1,), (None,), (None,), (3,)])
    lookup_df = create_df(spark, "key int, label string", [(1, "one"), (None, "none")])
    assert_rows_equal(
        null_safe_join(df, lookup_df, ["key"], "left"),
        [(1, "one"), (None, "none"), (None, "none"), (3, None)],
    )


def test_tiled_join_returns_each_match_once(spark):
    left = [("hot", i % 20) for i in range(25)] + [("rare", 1), ("left only", 2)]
    right = [("hot", i) for i in range(11)] + [("rare", 3), ("right only", 4)]
    joined_df = tiled_join(
        create_df(spark, "key string, a int", left),
        create_df(spark, "key string, b int", right),
        ["key"],
        4,
    )
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for (key, a), (right_key, b) in product(left, right)
            if key == right_key
        ],
    )


def test_ordered_scan_computes_totals_and_lag_across_range_partitions(spark):
    rng = Random(3)
    keys = ["hot", "hot", "hot", None, "a", "b"]
    data = [
        (rng.choice(keys), step, rng.randint(-3, 9), rng.choice([None, "x", "y"]))
        for step in range(300)
    ]
    expected = []
    totals = defaultdict(int)
    last_note = {}
    for key, step, amount, note in data:
        totals[key] += amount
        expected.append((key, step, amount, note, totals[key], last_note.get(key)))
        last_note[key] = note

    df = create_df(
        spark,
        "key string, step int, amount int, note string",
        rng.sample(data, len(data)),
    )
    amount = col("amount")
    with settings(spark, MANY_SMALL_PARTITIONS_CONF):
        scanned_df = ordered_scan(
            df,
            ["key"],
            ["step"],
            {"so_far": amount},
            {"total": amount},
            {"last_note": "note"},
        )
        result_df = scanned_df.select(*df.columns, "so_far", "last_note", "total")
        assert_rows_equal(result_df, [(*row, totals[row[0]]) for row in expected])


def test_explode_range_is_contiguous_across_blocks(spark):
    upper_bounds = [None, -1, 0, 3, 4, 9]
    exploded_df = explode_range(
        create_df(spark, "last int", [(last,) for last in upper_bounds]),
        col("last"),
        "number",
        block_rows=4,
    )
    assert_rows_equal(
        exploded_df,
        [(last, number) for last in upper_bounds[1:] for number in range(last + 1)],
    )


def test_fill_gaps_adds_zeros_only_between_min_and_max(spark):
    series_df = create_df(spark, "year int, events int", [(2000, 5), (2003, 1)])
    assert_rows_equal(
        fill_gaps(series_df, "year"), [(2000, 5), (2001, 0), (2002, 0), (2003, 1)]
    )


def test_merge_intervals_combines_nested_and_adjacent_intervals(spark):
    def day(offset: int) -> date:
        return date(2000, 1, 1) + timedelta(offset)

    intervals = [
        ("a", day(first), day(last))
        for first, last in [(0, 9), (0, 0), (2, 3), (10, 10), (12, 13)]
    ]
    merged_df = merge_intervals(
        create_df(spark, "key string, first_day date, last_day date", intervals),
        ["key"],
    )
    assert_rows_equal(
        merged_df, [("a", day(0), day(10), 4, None), ("a", day(12), day(13), 1, 1)]
    )


@pytest.mark.parametrize(
    "moment, expected", [(9, []), (10, [(10,)]), (19, [(10,)]), (None, [(20,)])]
)
def test_as_of_selects_latest_snapshot_at_or_before_timestamp(spark, moment, expected):
    assert_rows_equal(
        as_of(create_df(spark, "uploaded_at bigint", [(10,), (20,)]), moment), expected
    )


def reference_frequent_itemsets(
    groups: dict[int, set[str]], size: int, min_support: int
) -> list[tuple]:
    candidates = combinations(sorted(set().union(*groups.values())), size)
    itemset_counts = [
        (*items, sum(group.issuperset(items) for group in groups.values()))
        for items in candidates
    ]
    return [row for row in itemset_counts if row[-1] >= min_support]


@pytest.mark.parametrize("min_shared", [2, 10])
def test_frequent_pairs_match_brute_force(spark, groups, min_shared):
    assert_rows_equal(
        frequent_pairs(memberships(spark, groups), min_shared),
        reference_frequent_itemsets(groups, 2, min_shared),
    )


def test_frequent_pairs_reject_min_support_below_two(spark, groups):
    with pytest.raises(ValueError, match="at least 2"):
        frequent_pairs(memberships(spark, groups), 1)


def test_frequent_triples_match_brute_force(spark, groups):
    assert_rows_equal(
        frequent_triples(memberships(spark, groups), 6).drop("fewest_groups"),
        reference_frequent_itemsets(groups, 3, 6),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_groups_match_brute_force(spark, groups, threshold):
    eligible_groups = [
        (group, items) for group, items in groups.items() if len(items) >= 3
    ]
    expected = [
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(eligible_groups, 2)
        if len(items_a & items_b) >= threshold * len(items_a | items_b)
    ]
    assert_rows_equal(
        similar_groups(memberships(spark, groups), threshold, min_size=3), expected
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    short_texts = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("a \U0001f9b8", repeat=length)
    ]
    long_texts = ["word " * 200 + suffix for suffix in ("", "a", "b", "ab", "ba")]
    texts = sorted(short_texts + long_texts)
    pairs_df = one_edit_pairs(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert_rows_equal(
        pairs_df, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )

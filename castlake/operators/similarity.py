"""Exact similarity joins that compare only candidate pairs rather than all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from castlake.operators.joins import null_safe_join, tiled_join
from castlake.operators.ranking import with_row_numbers
from castlake.sources.scratch import materialize


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            column: f"{column}_{suffix}"
            for column in df.columns
            if column not in join_keys
        }
    )


def one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return pairs of rows whose distinct strings differ by one code point insertion, deletion or substitution.

    Columns are suffixed _a, for the string that sorts first, and _b. Each join key hashes the prefix
    and suffix around a wildcard, which either replaces one code point or sits between two. Strings
    share a key if and only if they are one edit apart, so the join yields no false candidates.
    """
    # Each string has two keys per code point, so key rows carry a row ID instead of the string.
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    wildcards_df = indexed_df.withColumn(
        "_hole", explode(sequence(lit(0), 2 * length(text_col)))
    )
    prefix_len = shiftright("_hole", 1)
    wildcard_len = col("_hole").bitwiseAND(1)
    keyed_df = wildcards_df.select(
        "_row",
        xxhash64(
            prefix_len,
            left(text_col, prefix_len),
            substr(text_col, prefix_len + wildcard_len + 1),
        ).alias("_key"),
    )
    duplicate_keys_df = (
        keyed_df.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    candidates_df = materialize(
        null_safe_join(keyed_df, duplicate_keys_df, ["_key"], "left_semi")
    )

    matches_df = tiled_join(
        _suffix_columns(candidates_df, "a", "_key"),
        _suffix_columns(candidates_df, "b", "_key"),
        ["_key"],
    )
    pairs_df = matches_df.filter(col("_row_a") != col("_row_b")).drop("_key").distinct()
    for side in ("a", "b"):
        pairs_df = null_safe_join(
            pairs_df, _suffix_columns(indexed_df, side), [f"_row_{side}"]
        ).drop(f"_row_{side}")
    text_a = col(f"{text_col}_a")
    text_b = col(f"{text_col}_b")
    # The Levenshtein check only guards against hash collisions.
    return pairs_df.filter((text_a < text_b) & (levenshtein(text_a, text_b, 1) == 1))


def similar_groups(
    memberships_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return pairs of groups (`a` < `b`) with at least `min_size` items each and `jaccard` >= `threshold`.

    `memberships_df` must be a materialized table of distinct `group` and `item` pairs; a group's
    items are never collected into one row. Groups with identical items are deduplicated and
    compared once, through a representative.
    """
    representatives_df = materialize(
        _find_group_representatives(memberships_df, min_size)
    )
    is_representative = col("group") == col("representative")
    distinct_pairs_df = _similar_distinct_groups(
        memberships_df,
        representatives_df.filter(is_representative).select("group", "size"),
        threshold,
    )
    identical_pairs_df = representatives_df.filter(~is_representative).select(
        col("representative").alias("group_a"),
        col("representative").alias("group_b"),
        "size",
        lit(1.0),
    )
    similar_pairs_df = materialize(
        distinct_pairs_df.union(identical_pairs_df.distinct())
    )

    group_mapping_df = representatives_df.select("representative", "group")
    expanded_a_df = null_safe_join(
        similar_pairs_df, group_mapping_df.toDF("group_a", "a"), ["group_a"]
    )
    return (
        tiled_join(expanded_a_df, group_mapping_df.toDF("group_b", "b"), ["group_b"])
        .filter((col("group_a") != col("group_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            "shared",
            "jaccard",
        )
    )


def _find_group_representatives(memberships_df: DataFrame, min_size: int) -> DataFrame:
    """Return the `size` and `representative` of each group with at least `min_size` items.

    The representative is the minimum group with the same size and 128-bit item hash.
    """
    hashes = {f"hash{seed}": bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)}
    groups_df = (
        memberships_df.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            *(expr.alias(name) for name, expr in hashes.items()),
        )
        .filter(col("size") >= min_size)
    )
    fingerprint_cols = ["size", *hashes]
    representatives_df = groups_df.groupBy(*fingerprint_cols).agg(
        F.min("group").alias("representative")
    )
    return null_safe_join(groups_df, representatives_df, fingerprint_cols).select(
        "group", "representative", "size"
    )


def _similar_distinct_groups(
    memberships_df: DataFrame, groups_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run a prefix-filtered similarity join (Xiao, Wang, Lin and Yu, WWW 2008), with `group_a` the smaller group.

    When each group's items are sorted by ascending frequency, two similar groups must share an
    item in their prefixes. Frequent items sort last and so generate no candidate pairs.
    """

    def meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
        return count * min_ratio.denominator >= total * min_ratio.numerator

    members_df = null_safe_join(memberships_df, groups_df, ["group"])
    frequencies_df = members_df.groupBy("item").agg(F.count("*").alias("frequency"))
    ranked_df = with_row_numbers(
        null_safe_join(members_df, frequencies_df, ["item"]),
        ["group"],
        ["frequency", "item"],
        "position",
    )
    size = col("size")
    remaining = col("remaining")
    suffix_lengths_df = ranked_df.select(
        "item", "group", "size", (size - col("position") + 1).alias("remaining")
    )
    prefixes_df = materialize(
        suffix_lengths_df.filter(meets_ratio(remaining, threshold, size))
    )
    short_prefixes_df = prefixes_df.filter(
        meets_ratio(remaining, 2 * threshold / (1 + threshold), size)
    )

    size_a, size_b = col("size_a"), col("size_b")
    a_is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (col("group_a") < col("group_b"))
    )
    max_overlap = least("remaining_a", "remaining_b")
    pair_cols = ["group_a", "group_b", "size_a", "size_b"]
    candidates_df = (
        tiled_join(
            _suffix_columns(short_prefixes_df, "a", "item"),
            _suffix_columns(prefixes_df, "b", "item"),
            ["item"],
        )
        .filter(
            a_is_smaller
            & meets_ratio(max_overlap, threshold, size_a + size_b - max_overlap)
        )
        .select(*pair_cols)
        .distinct()
    )
    items_a_df = null_safe_join(
        candidates_df, _suffix_columns(memberships_df, "a", "item"), ["group_a"]
    )
    shared_items_df = null_safe_join(
        items_a_df,
        _suffix_columns(memberships_df, "b", "item"),
        ["group_b", "item"],
        "left_semi",
    )
    intersection_size = col("shared")
    union_size = size_a + size_b - intersection_size
    return (
        shared_items_df.groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(meets_ratio(intersection_size, threshold, union_size))
        .select(
            "group_a",
            "group_b",
            "shared",
            (intersection_size / union_size).alias("jaccard"),
        )
    )

"""Distributed k-way merge of materialized sorted runs, where each task merges one key range of many runs."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from castlake.llm.batches import ship_package
from castlake.operators.ranking import ordered_scan
from castlake.sources.scratch import materialize, release

BLOCK_LINES = 128
FAN_IN = 256

# A run is stored as blocks of consecutive lines, numbered in ascending order, each with its first and last line.
RUN_SCHEMA = "run long, block long, first string, last string, lines array<string>"

# A shard also receives, per run, up to one block that starts in an earlier shard. This limits that overlap to 20%.
_BLOCKS_PER_RUN = 4
_SHARD_STRIDE = 2**24


def lines_to_blocks(
    run_id: int, lines: Sequence[str], block_lines: int, first_block_id: int = 0
) -> pa.Table:
    """Split a non-empty sequence of sorted lines into blocks, returned as rows of `RUN_SCHEMA`."""
    blocks = [
        lines[start : start + block_lines]
        for start in range(0, len(lines), block_lines)
    ]
    return pa.Table.from_pylist(
        [
            {
                "run": run_id,
                "block": block_id,
                "first": block[0],
                "last": block[-1],
                "lines": block,
            }
            for block_id, block in enumerate(blocks, first_block_id)
        ]
    )


def merge_runs(
    runs_df: DataFrame,
    n_runs: int,
    fan_in: int = FAN_IN,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Merge `n_runs` sorted runs into a single run. Lines must be unique across all runs.

    Each pass merges groups of about `fan_in` runs. A group is range-partitioned into shards on the first
    lines of its blocks, so shard size is bounded regardless of key skew, and lines are never re-sorted.
    """
    if fan_in < 2:
        raise ValueError("A pass must merge at least two runs.")

    def merge_shard(shard: pa.Table) -> pa.Table:
        return _merge_shard(shard, block_lines)

    ship_package(runs_df.sparkSession)
    runs_df = materialize(runs_df)
    while n_runs > 1:
        n_groups = -(-n_runs // fan_in)
        grouped_df = runs_df.withColumn("group", pmod(xxhash64("run"), lit(n_groups)))
        shards = _assign_shards(
            grouped_df, _BLOCKS_PER_RUN * min(n_runs, fan_in)
        ).groupBy("group", "shard")
        merged_df = materialize(shards.applyInArrow(merge_shard, RUN_SCHEMA))
        release(runs_df)
        runs_df, n_runs = merged_df, n_groups
    return runs_df


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Yield the lines of sorted runs in order, redoing only the comparisons on the winner's leaf-to-root path."""
    iterators = [iter(run) for run in runs]
    k = len(runs)
    if not k:
        return
    heads = [next(iterator, None) for iterator in iterators]

    def has_smaller_head(run_id: int, other_id: int) -> bool:
        return heads[run_id] is not None and (
            heads[other_id] is None or heads[run_id] < heads[other_id]
        )

    # Node n has children 2n and 2n + 1, and run r is leaf k + r.
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _assign_shards(blocks_df: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Replicate each block to every `shard` its key range overlaps. `home` is the shard in which it starts."""
    bounds_df = blocks_df.select(
        "group",
        "run",
        "block",
        posexplode(array("first", "last")).alias("is_last", "line"),
    )
    running_counts_df = ordered_scan(
        bounds_df, ["group"], ["line", "is_last"], {"begun": 1 - col("is_last")}
    )
    shard_ranges_df = running_counts_df.groupBy("run", "block").agg(
        expr(f"(min(begun) - 1) div {blocks_per_shard}").alias("home"),
        # A shard's first block is also sent to the previous shard, which uses it as its exclusive upper bound.
        expr(
            f"sequence((min(begun) - 2) div {blocks_per_shard}, (max(begun) - 1) div {blocks_per_shard})"
        ).alias("shards"),
    )
    return blocks_df.join(shard_ranges_df, ["run", "block"]).select(
        "group", explode("shards").alias("shard"), "home", "run", "block", "lines"
    )


def _merge_shard(shard: pa.Table, block_lines: int) -> pa.Table:
    blocks = shard.sort_by([("run", "ascending"), ("block", "ascending")]).to_pylist()
    group_id = blocks[0]["group"]
    shard_id = blocks[0]["shard"]
    start = min(block["lines"][0] for block in blocks if block["home"] == shard_id)
    stop = next(
        (block["lines"][0] for block in blocks if block["home"] > shard_id), None
    )
    runs = [
        [
            line
            for block in run_blocks
            for line in block["lines"]
            if line >= start and (stop is None or line < stop)
        ]
        for _, run_blocks in groupby(blocks, lambda block: block["run"])
    ]
    return lines_to_blocks(
        group_id, list(loser_tree_merge(runs)), block_lines, shard_id * _SHARD_STRIDE
    )

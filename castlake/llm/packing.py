"""Pack tokenised documents into fixed-length training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Pieces and gaps (the free space
in open sequences) are range-partitioned and sorted together by descending size, and a sweep assigns each
piece the smallest fitting gap not taken by an earlier piece. The sweep is bracket matching: gaps are
opening brackets, pieces are closing brackets, and a matched pair has the same nesting level. Each
partition needs only its starting level, so all partitions are swept in parallel.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from castlake.llm.batches import lengths_to_offsets, cut, map_segments, concat_ranges
from castlake.llm.corpus import doc_id, spread, text_bytes, temp_column_name
from castlake.llm.subwords import subwords
from castlake.sources.scratch import materialize, release

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**25),
}
_RUN_KEYS = ["range", "size", "is_gap"]


def chunk_documents(
    documents_df: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the result into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Each piece has a `doc_id`, an index `piece`, a token offset
    `start`, a `length`, and token `ids` as little-endian 32-bit integers. A null or empty text yields just
    `end_id`. Every row is chunked independently, even if its document id is null or duplicated.
    """
    texts_df = spread(documents_df).select(doc_id(), text_bytes())
    return map_segments(
        texts_df, partial(_chunk_segment, tokenizer, capacity, end_id), _PIECE_SCHEMA
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`, so that sequences are contiguous and within `capacity`.

    Rows whose `length` is null or outside 1 to `capacity` get null for both. Other columns are passed
    through, and only lengths are used in the sweeps. Ties in length are broken by stored order.
    """
    spark = pieces_df.sparkSession
    row_id_col = temp_column_name()
    indexed_df = pieces_df.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, _PARQUET_WRITE_OPTIONS)
    items_df = materialized_df.select(
        col(row_id_col).alias("id"), col("length").cast("long").alias("size")
    )
    items_df = items_df.filter(col("size").between(1, capacity))

    # Pieces longer than half the capacity cannot share a sequence, so each opens its own, with an even id.
    is_long = 2 * col("size") > capacity
    free_space = lit(capacity).cast("long").alias("room")
    placement_dfs = [
        items_df.filter(is_long).select(
            "id", "size", (2 * col("id")).alias("sequence_id"), free_space
        )
    ]
    pending_df = items_df.filter(~is_long).withColumn("is_gap", lit(False))
    n_opened, min_size, previous_dfs = 0, 1, []
    while min_size:
        sorted_df = _range_partition_and_sort(
            pending_df.unionByName(_remaining_gaps(placement_dfs[-1])).filter(
                col("size") >= min_size
            )
        )
        release(*previous_dfs)
        previous_dfs = [sorted_df]
        sweep = _SweepState(sorted_df, capacity)
        levels_df = sweep.with_levels(
            sorted_df.unionByName(
                _open_sequences(spark, n_opened, sweep.opening, capacity)
            )
        )
        is_matched = col("top") > col("floor")
        placement_dfs.append(
            materialize(_match_pieces_to_gaps(levels_df.filter(is_matched)))
        )
        pending_df = levels_df.filter(~is_matched).select("id", "size", "is_gap")
        n_opened = n_opened + sweep.opening
        min_size = sweep.shortest_left
    release(*previous_dfs)

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offset = (F.sum("size").over(sequence_window) - col("size")).alias("offset")
    assignments_df = reduce(DataFrame.unionByName, placement_dfs).select(
        col("id").alias(row_id_col), "sequence_id", offset
    )
    return materialized_df.join(assignments_df, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `offsets` and `doc_ids` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


class _SweepState:
    """Global state shared by the range partitions during one sweep.

    It is computed on the driver from runs: the rows of one partition with the same `size` and `is_gap`. The
    number of runs is at most the partition count plus twice the capacity, regardless of the number of pieces.
    """

    def __init__(self, sorted_df: DataFrame, capacity: int):
        run_stats = (
            sorted_df.groupBy(*_RUN_KEYS)
            .agg(F.min("rank").alias("first"), count("*").alias("n"))
            .toArrow()
        )
        # New sequences have the largest gaps, so their run comes first.
        new_sequence_run = pa.table(
            [[-1], [capacity], [True], [0], [0]], schema=run_stats.schema
        )
        runs = pa.concat_tables([new_sequence_run, run_stats.sort_by("first")])
        size, is_gap, row_counts = (
            runs[name].to_numpy().copy() for name in ("size", "is_gap", "n")
        )
        piece_counts, gap_counts = (
            np.bincount(size, row_counts * mask, capacity + 1).astype(np.int64)
            for mask in (~is_gap, is_gap)
        )
        self.opening = row_counts[0] = _min_new_sequences(piece_counts, gap_counts)

        # In one sweep, a gap accepts as many pieces as it could hold if each were the largest piece that fits it.
        largest_fitting = np.maximum.accumulate(
            np.where(piece_counts > 0, np.arange(capacity + 1), 0)
        )[size]
        step = np.where(
            is_gap, (largest_fitting > 0) * size // np.maximum(largest_fitting, 1), -1
        )
        levels = lengths_to_offsets(row_counts * step)
        prefix_min = np.minimum.accumulate(levels)
        suffix_min = np.minimum.accumulate(levels[::-1])[::-1]
        floor = np.where(is_gap, suffix_min[1:], prefix_min[:-1])
        unmatched_sizes = size[~is_gap & (levels[1:] < floor)]
        self.shortest_left = (
            int(unmatched_sizes.min()) if len(unmatched_sizes) else None
        )
        run_columns = {name: runs[name] for name in (*_RUN_KEYS, "first")}
        self._runs = pa.table(
            {**run_columns, "level": levels[:-1], "step": step, "floor": floor}
        )

    def with_levels(self, sorted_df: DataFrame) -> DataFrame:
        """Add the range of nesting levels (`floor`, `top`] at which each row has a matching bracket."""
        runs_df = broadcast(sorted_df.sparkSession.createDataFrame(self._runs))
        level_before = col("level") + (col("rank") - col("first")) * col("step")
        level_after = level_before + col("step")
        level_bounds = {
            "top": greatest(level_before, level_after),
            "floor": greatest("floor", least(level_before, level_after)),
        }
        return sorted_df.join(runs_df, _RUN_KEYS).withColumns(level_bounds)


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts by size.

    Pieces of at least a given length fit only in gaps of at least that length, which gives a bound by total
    size and another by count. Opening no more sequences than the lower bound keeps the packing tight.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lengths = np.flatnonzero(piece_counts)
    excess_tokens = np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max()
    lower_bounds = [0, -(-excess_tokens // capacity)]
    for pieces_per_sequence, first_index in zip(
        *np.unique(capacity // lengths, return_index=True)
    ):
        excess_pieces = piece_counts[lengths[first_index] :].sum() - gap_counts @ (
            sizes // lengths[first_index]
        )
        lower_bounds.append(-(-excess_pieces // pieces_per_sequence))
    return int(max(lower_bounds))


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    sort_keys = [desc("size"), desc("is_gap"), asc("id")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )


def _open_sequences(
    spark: SparkSession, n_opened: int, n_new: int, capacity: int
) -> DataFrame:
    """Return a gap row for each of `n_new` empty sequences, which are assigned odd ids."""
    return spark.range(n_new).select(
        (2 * (col("id") + n_opened) + 1).alias("id"),
        lit(capacity).cast("long").alias("size"),
        lit(True).alias("is_gap"),
        lit(-1).alias("range"),
        col("id").alias("rank"),
    )


def _match_pieces_to_gaps(levels_df: DataFrame) -> DataFrame:
    """Match each piece to the preceding gap on its level, where the two alternate with at most one of each per size."""
    brackets_df = levels_df.select(
        "id",
        "size",
        "is_gap",
        explode(sequence(col("floor") + 1, "top")).alias("level"),
    )
    level_window = Window.partitionBy("level").orderBy(desc("size"), desc("is_gap"))
    paired_df = brackets_df.withColumns(
        {
            "sequence_id": lag("id").over(level_window),
            "room": lag("size").over(level_window),
        }
    )
    return paired_df.filter(~col("is_gap")).select("id", "size", "sequence_id", "room")


def _remaining_gaps(placements_df: DataFrame) -> DataFrame:
    free_space_df = placements_df.groupBy("sequence_id").agg(
        (F.max("room") - F.sum("size")).alias("size")
    )
    return free_space_df.select(
        col("sequence_id").alias("id"), "size", lit(True).alias("is_gap")
    )


def _chunk_segment(
    tokenizer: str, capacity: int, end_id: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, doc_offsets = subwords(tokenizer).of_texts(rows["text"])
    token_ids = np.insert(token_ids.astype(_ID_TYPE), doc_offsets[1:], end_id)
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": cut(token_ids, lengths_to_offsets(lengths)),
        }
    )

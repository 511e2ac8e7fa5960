"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document: each segment of a few megabytes holds the postings for all of its
words. This spreads very common words across the cluster, avoiding skew, and no postings are shuffled
during indexing or search. One index can be reused for any number of benchmarks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sort_array,
    zeroifnull,
)

from castlake.llm.batches import (
    SEGMENT_BYTES,
    iter_rows,
    map_batches,
    map_segments,
    materialize_wide,
    iter_query_blocks,
)
from castlake.llm.corpus import document_key, spread, text_bytes, temp_column_name
from castlake.llm.postings import (
    MATCH_SCHEMA,
    SEGMENT_SCHEMA,
    Phrases,
    index_segment,
    search_segment,
)
from castlake.operators.joins import null_safe_join
from castlake.sources.scratch import empty, materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 2**20


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index the position of every word in `text` and return the materialized segments. A null text has no words.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    texts = spread(documents).select(document_key().alias("document"), text_bytes())
    return materialize_wide(
        map_segments(texts, index_segment, SEGMENT_SCHEMA, segment_bytes)
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans, from `start` up to `end`, where a `document` matches an n-gram of item `item_id`.

    An n-gram is `window` consecutive words of an item's `text`, or the whole text if it is shorter. With
    `slop` zero it must occur as an exact phrase. Otherwise up to `slop` other words may appear between its
    words, and the shortest such spans match. Overlapping matches of an item are usually merged into one row.
    Items without words match nothing. The benchmark is broadcast in blocks of `block_bytes`.
    """
    spark = index.sparkSession
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_bytes()
    )
    match_dfs = [empty(spark, MATCH_SCHEMA)]
    for block in iter_query_blocks(
        items, length("text") + zeroifnull(octet_length("item_id")) + 8, block_bytes
    ):
        phrases = spark.sparkContext.broadcast(Phrases.windows_of(block, window))
        match_dfs.append(
            materialize(
                map_batches(
                    index, partial(_search_partition, phrases, slop), MATCH_SCHEMA
                )
            )
        )
        phrases.destroy()
    return reduce(DataFrame.union, match_dfs)


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, the matched word count `n_hit` and sorted, distinct `item_ids` per indexed row.

    Rows with a duplicate id are each evaluated on their own text. Matches of an item with a null id count
    towards `n_hit`, but the item is omitted from `item_ids`.
    """
    document_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    coverage_df = matches.distinct().withColumn("new_words", new_words)
    hits_df = coverage_df.groupBy("document").agg(
        F.sum("new_words").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts_df = index.select(inline(arrays_zip("documents", "n_words"))).toDF(
        "document", "n_words"
    )
    return null_safe_join(word_counts_df, hits_df, ["document"], "left").select(
        "document.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows that have no match, with all their columns. Duplicate rows are kept or dropped together."""
    join_key = temp_column_name()
    matched_keys = matches.select(col("document").alias(join_key)).distinct()
    return null_safe_join(
        documents.withColumn(join_key, document_key()),
        matched_keys,
        [join_key],
        "left_anti",
    ).drop(join_key)


def _search_partition(
    phrases: Broadcast, slop: int, segments: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in iter_rows(segments):
        yield from search_segment(segment, phrases.value, slop)

"""Near-duplicate detection with SimHash. Candidates come from covering LSH (Pagh, SODA 2016), with no false negatives."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from castlake.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    map_batches,
    of_texts,
    concat_ranges,
)
from castlake.llm.corpus import document_key, spread, temp_column_name
from castlake.llm.words import WHITESPACE_RULE, split_words
from castlake.operators.components import connected_components
from castlake.operators.joins import null_safe_join
from castlake.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_SIZE = 2048

_FINGERPRINT_BITS = 64
_SEED = 42
_CHUNK_SIZE = 2**18
_BUCKET_KEYS = ["mask", "key"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `document` key, its 64-bit `fingerprint`, and the key of its group's `representative`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is a group.
    The representative has the smallest `doc_id`; null ids sort last, and ties are broken by a hash of the text.
    Null texts and texts with no words get fingerprint zero and are linked as usual. Duplicate rows are preserved.
    """
    fingerprint = of_texts(
        documents.sparkSession,
        partial(fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints_df = materialize(
        spread(documents).select(
            document_key().alias("document"), fingerprint.alias("fingerprint")
        )
    )
    components_df = cluster_fingerprints(fingerprints_df, max_distance, max_bucket_size)
    labelled_df = null_safe_join(
        fingerprints_df, components_df, ["fingerprint"], "left"
    )
    members_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_document = min_by("document", struct(isnull("document.doc_id"), "document"))
    representatives_df = members_df.groupBy("component").agg(
        min_document.alias("representative")
    )
    return null_safe_join(members_df, representatives_df, ["component"]).drop(
        "component"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep each group's representative row, with all columns. Among rows with the same key, an arbitrary one is kept."""
    key_col = temp_column_name()
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    representatives_df = groups_df.filter(
        col("document") == col("representative")
    ).select(col("document").alias(key_col))
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as the bitwise majority of its shingle hashes. A shorter text is one shingle."""
    words = split_words(texts, WHITESPACE_RULE)
    data = words.data.tobytes()
    lengths = words.lengths
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)

    votes = np.zeros((len(texts), _FINGERPRINT_BITS), np.uint64)
    for start in range(0, len(shingle_starts), _CHUNK_SIZE):
        start_words = shingle_starts[start : start + _CHUNK_SIZE]
        chunk_text_indices = text_indices[start : start + _CHUNK_SIZE]
        end_words = start_words + np.minimum(lengths[chunk_text_indices], shingle_words)
        spans = zip(
            (words.offsets[start_words] + 1).tolist(), words.offsets[end_words].tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(data[begin:end], _SEED) for begin, end in spans], np.uint64
        )
        text_starts = np.flatnonzero(np.diff(chunk_text_indices, prepend=-1))
        for bit in range(_FINGERPRINT_BITS):
            votes[chunk_text_indices[text_starts], bit] += np.add.reduceat(
                (hashes >> np.uint64(bit)) & np.uint64(1), text_starts
            )
    majority = 2 * votes.astype(np.int64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks that include `fixed_mask`, such that any `max_distance` free bits are all unset in some mask.

    Each free bit is assigned a non-zero vector in GF(2)^(max_distance + 1). Each non-zero vector also defines a
    mask: the bits whose assigned vector has an odd dot product with it. The vectors of `max_distance` bits cannot
    span the whole space, so some vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    # Assign unit vectors first, so that every mask gains a bit as long as more than `max_distance` bits are free.
    bit_vectors = sorted(vectors, key=int.bit_count)
    masks = {
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (bit_vectors[i % len(bit_vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(
        ((mask | fixed_mask) + 2 ** (_FINGERPRINT_BITS - 1)) % 2**_FINGERPRINT_BITS
        - 2 ** (_FINGERPRINT_BITS - 1)
        for mask in masks
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the connected `component` of each distinct `fingerprint` that has a neighbour within `max_distance`.

    Fingerprints are deduplicated before the search. A bucket larger than `max_bucket_size` is split recursively
    with covering masks over its remaining free bits, so no matching pair is lost. Tasks emit only the star edges
    of their local components, rather than every matching pair.
    """
    spark = fingerprints_df.sparkSession
    # A bucket with only `max_distance` free bits cannot be split further.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    pending_df = materialize(
        fingerprints_df.select(
            "fingerprint", lit(0).cast("long").alias("mask")
        ).distinct()
    )
    masks, bucket_dfs = [0], []
    while masks:
        refined_masks = {
            "mask": masks,
            "finer": [covering_masks(max_distance, mask) for mask in masks],
        }
        with_masks_df = pending_df.join(
            broadcast(spark.createDataFrame(pa.table(refined_masks))), "mask"
        )
        entries_df = with_masks_df.select("fingerprint", explode("finer").alias("mask"))
        entries_df = entries_df.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = (
            entries_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count")
        )
        hot_keys_df, metrics = materialize_with_metrics(
            oversized_df, masks=collect_set("mask")
        )
        if masks := list(metrics["masks"]):
            pending_df = materialize(
                null_safe_join(entries_df, hot_keys_df, _BUCKET_KEYS, "left_semi")
                .drop("key")
                .distinct()
            )
            entries_df = null_safe_join(
                entries_df, hot_keys_df, _BUCKET_KEYS, "left_anti"
            )
        bucket_dfs.append(entries_df)

    buckets_df = (
        reduce(DataFrame.union, bucket_dfs)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    edges_df = map_batches(
        buckets_df,
        partial(_build_star_edges, max_distance),
        "centre long, fingerprint long",
    )
    members_df = edges_df.select(
        "centre", explode(array("centre", "fingerprint")).alias("fingerprint")
    ).distinct()
    return connected_components(members_df, "centre", "fingerprint").select(
        "fingerprint", "component"
    )


def _build_star_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and emit an edge from each linked fingerprint to its component's root."""
    for values, bucket_sizes in _iter_complete_buckets(batches):
        indices = np.arange(len(values))
        pair_counts = (
            np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes) - indices - 1
        )
        roots = indices.copy()
        for chunk in bounded_slices(pair_counts, _CHUNK_SIZE):
            left = np.repeat(indices[chunk], pair_counts[chunk])
            right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        is_child = roots != indices
        yield pa.record_batch(
            {"centre": values[roots[is_child]], "fingerprint": values[is_child]}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket sizes from sorted batches, buffering each batch's last bucket until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")],
            ]
        )
        starts = np.append(
            0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
        )
        yield rows[2, : starts[-1]], np.diff(starts)
        buffered = rows[:, starts[-1] :]
    yield buffered[2], np.array([buffered.shape[1]])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets at both ends of each edge (union-find). `roots` holds the smallest member of each element's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

"""Score documents with a self-attention language model trained on the corpus, alongside a unigram baseline.

The corpus is tokenized once and stored in segments. Each text becomes its words, with A-Z lowercased,
plus an end token, so a null or empty text has only that token. Every row is trained on or scored
independently, even if its id is null or duplicated. Training runs for a single epoch.
"""

import copy
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from castlake.llm import batches
from castlake.llm.attention import AttentionNetwork, ModelConfig, window_batches
from castlake.llm.batches import (
    lengths_to_offsets,
    cut,
    iter_rows,
    joined,
    cell_to_numpy,
    concat_ranges,
    to_wide_row,
)
from castlake.llm.corpus import doc_id, spread, text_bytes
from castlake.llm.subwords import subwords
from castlake.llm.words import WHITESPACE_RULE, split_words, word_offsets
from castlake.session import get_shuffle_partitions
from castlake.sources.scratch import materialize, materialize_with_metrics

SYNC_ROUNDS = 3
LEARNING_RATE = 0.2

# Words are dictionary-encoded: `terms` holds the distinct words, each prefixed with a space, and `words` holds each
# word's index into `terms`. `pieces` holds the terms' subword ids, with offsets in `piece_bounds`. Counts cover only
# the segment's training documents.
_SEGMENT_SCHEMA = (
    "doc_id array<long>, training array<boolean>, n_words array<long>, words binary, "
    "n_terms long, terms binary, term_counts binary, pieces binary, piece_bounds binary, "
    "subword_ids array<long>, subword_counts array<long>"
)
_BASELINE_SCHEMA = (
    "segment long, n_terms long, doc_id array<long>, training array<boolean>, n_words array<long>, "
    "n_known array<long>, log_counts array<double>"
)
_SCORE_SCHEMA = "segment long, place int, n_subwords long, score double"
_REQUEST_SCHEMA = "bucket long, asking long, slots binary, terms binary, counts binary"
_RESPONSE_SCHEMA = "bucket long, asking long, slots binary, counts binary, n_terms long"
_TERMS_PER_BUCKET = 2**17
_MAX_REQUESTERS_PER_BUCKET = 2**18
_BATCH_TOKENS = 16_384
_SCORING_BATCH_TOKENS = 32_768
_MIN_STEPS = 48


def encode_corpus(
    documents: DataFrame,
    is_training: Column,
    tokenizer: str,
    segment_bytes: int = batches.SEGMENT_BYTES,
) -> DataFrame:
    """Materialize the documents as segments of words and subword ids. `is_training` selects the training set."""
    texts = spread(documents).select(
        doc_id(), is_training.eqNullSafe(True).alias("training"), text_bytes()
    )
    segments = batches.map_segments(
        texts, partial(_encode_segment, tokenizer), _SEGMENT_SCHEMA, segment_bytes
    )
    return batches.materialize_wide(
        segments.withColumn("segment", monotonically_increasing_id())
    )


def train(
    segments: DataFrame,
    config: ModelConfig = ModelConfig(),
    sync_rounds: int = SYNC_ROUNDS,
    rate: float = LEARNING_RATE,
) -> AttentionNetwork:
    """Train on all training documents using local SGD with parameter averaging.

    In each sync round, every task trains its own model replica on the next shard of each of its segments,
    and Spark averages the updates, weighted by token count. With no training documents, all subwords
    remain equally likely. The model size depends only on the tokenizer and `config`; the weights also
    depend slightly on how the corpus is partitioned.
    """
    segment_counts = segments.select(
        inline(arrays_zip("subword_ids", "subword_counts"))
    )
    totals = (
        segment_counts.groupBy("subword_ids")
        .agg(F.sum("subword_counts").alias("n"))
        .toArrow()
    )
    network = AttentionNetwork(
        np.bincount(totals["subword_ids"].to_numpy(), totals["n"].to_numpy(), 2), config
    )

    tokens_df = segments.select(
        "training", "n_words", "words", "pieces", "piece_bounds"
    )
    weighted_means = [
        F.sum(col("change")[i] * col("tokens")) / F.sum("tokens")
        for i in range(2 * config.width)
    ]
    for sync_round in range(sync_rounds):
        broadcast_network = segments.sparkSession.sparkContext.broadcast(network)
        train_func = partial(
            _train_partition, broadcast_network, sync_round, sync_rounds, rate
        )
        updates_df = batches.map_batches(
            tokens_df, train_func, "row long, tokens long, change array<float>"
        )
        rows, *columns = (
            column.to_numpy()
            for column in updates_df.groupBy("row")
            .agg(*weighted_means)
            .toArrow()
            .columns
        )
        network.weights[rows] += np.column_stack(columns[: config.width])
        network.history[rows] += np.column_stack(columns[config.width :])
        broadcast_network.destroy()
    return network


def score_documents(segments: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Return each document's `score`, the log10 probability of its `n_subwords` ids, and its unigram baseline."""
    broadcast_network = segments.sparkSession.sparkContext.broadcast(network)
    tokens_df = segments.select("segment", "n_words", "words", "pieces", "piece_bounds")
    scores_df = batches.map_batches(
        tokens_df, partial(_score_partition, broadcast_network), _SCORE_SCHEMA
    )
    return (
        score_unigram_baseline(segments)
        .join(scores_df, ["segment", "place"])
        .drop("segment", "place")
    )


def score_unigram_baseline(
    segments: DataFrame,
    terms_per_bucket: int = _TERMS_PER_BUCKET,
    fan_in: int = _MAX_REQUESTERS_PER_BUCKET,
) -> DataFrame:
    """Return each document's `n_tokens`, `n_known` tokens seen in training, and add-one smoothed `base_score`.

    The vocabulary is hash-partitioned into buckets of about `terms_per_bucket` entries and is never collected
    to the driver. Each segment sends its local counts to a bucket in one row and gets the corpus counts back.
    No task receives requests from more than about `fan_in` segments at once, even for the most common words.
    """
    if fan_in < 2:
        raise ValueError("A bucket must hear from at least two segments at once.")
    n_segments, n_entries = segments.agg(
        count("*"), zeroifnull(F.sum("n_terms"))
    ).first()
    buckets = max(
        n_entries // terms_per_bucket, get_shuffle_partitions(segments.sparkSession)
    )
    terms_df = segments.select("segment", "terms", "term_counts")
    requests_df = batches.map_batches(
        terms_df, partial(_build_count_requests, buckets), _REQUEST_SCHEMA
    )
    responses_df = _lookup_corpus_counts(requests_df, n_segments, fan_in).drop("bucket")
    by_segment = segments.select(
        "segment", "doc_id", "training", "n_words", "words"
    ).groupBy("segment")
    sums_df = by_segment.cogroup(responses_df.groupBy("asking")).applyInArrow(
        _sum_counts_by_document, _BASELINE_SCHEMA
    )

    per_document = posexplode(
        arrays_zip("doc_id", "training", "n_words", "n_known", "log_counts")
    )
    materialized_df, metrics = materialize_with_metrics(
        sums_df.select("segment", "n_terms", per_document.alias("place", "own"))
        .select("*", "own.*")
        .drop("own"),
        ends=count_if("training"),
        words=zeroifnull(F.sum(when(col("training"), col("n_words")))),
        terms=zeroifnull(F.sum(when(col("place") == 0, col("n_terms")))),
    )
    end_token_seen = int(metrics["ends"] > 0)
    train_tokens = metrics["words"] + metrics["ends"]
    vocab_size = metrics["terms"] + end_token_seen
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + math.log10(metrics["ends"] + 1)
    return materialized_df.select(
        "segment",
        "place",
        "doc_id",
        "training",
        n_tokens.alias("n_tokens"),
        (col("n_known") + end_token_seen).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _encode_segment(tokenizer: str, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], WHITESPACE_RULE)
    vocabulary = subwords(tokenizer)
    terms, term_ids = words.encoded()
    is_training = rows["training"].to_numpy(zero_copy_only=False)
    term_counts = np.bincount(
        term_ids[np.repeat(is_training, words.lengths)], minlength=len(terms)
    )
    pieces, piece_offsets = vocabulary.of_texts(terms)
    subword_counts = np.bincount(
        pieces, np.repeat(term_counts, np.diff(piece_offsets))
    ).astype(np.int64)
    seen_ids = np.flatnonzero(subword_counts)
    return to_wide_row(
        doc_id=rows["doc_id"],
        training=rows["training"],
        n_words=pa.array(words.lengths),
        words=term_ids,
        n_terms=len(terms),
        terms=joined(terms),
        term_counts=term_counts.astype(np.int32),
        pieces=pieces,
        piece_bounds=piece_offsets,
        # The end token uses the first id after the tokenizer's vocabulary.
        subword_ids=pa.array(np.append(seen_ids, vocabulary.size)),
        subword_counts=pa.array(np.append(subword_counts[seen_ids], is_training.sum())),
    )


def _get_leaf_tokens(
    segment: pa.StructScalar, doc_indices: np.ndarray, network: AttentionNetwork
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected documents' tokens as leaf indices in the network's tree, and the document offsets."""
    n_words = segment["n_words"].values.to_numpy()
    leaf_of_id = network.tree.leaf_of_id
    term_ids = cell_to_numpy(segment["words"])[
        concat_ranges(lengths_to_offsets(n_words)[doc_indices], n_words[doc_indices])
    ]
    term_leaves = pa.ListArray.from_arrays(
        cell_to_numpy(segment["piece_bounds"]),
        leaf_of_id[cell_to_numpy(segment["pieces"])],
    )
    word_leaves = term_leaves.take(term_ids)
    offsets = word_leaves.offsets.to_numpy()[lengths_to_offsets(n_words[doc_indices])]
    return np.insert(
        word_leaves.values.to_numpy(), offsets[1:], leaf_of_id[-1]
    ), offsets + np.arange(len(offsets))


def _train_partition(
    start: Broadcast,
    share: int,
    shares: int,
    rate: float,
    segments: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = copy.deepcopy(start.value)
    rng = np.random.default_rng(share)
    n_tokens = 0
    for segment in iter_rows(segments):
        doc_indices = np.flatnonzero(
            segment["training"].values.to_numpy(zero_copy_only=False)
        )[share::shares]
        if len(doc_indices):
            tokens, offsets = _get_leaf_tokens(segment, doc_indices, network)
            batch_tokens = min(_BATCH_TOKENS, len(tokens) // _MIN_STEPS)
            for batch in window_batches(
                tokens, offsets, network.shape, batch_tokens, rng
            ):
                network.learn(batch, rate)
            n_tokens += len(tokens)
    delta = np.hstack(
        [network.weights - start.value.weights, network.history - start.value.history]
    )
    updated_rows = np.flatnonzero(delta.any(1))
    row_deltas = pa.ListArray.from_arrays(
        np.arange(len(updated_rows) + 1) * delta.shape[1], delta[updated_rows].ravel()
    )
    yield pa.record_batch(
        {
            "row": updated_rows,
            "tokens": np.full(len(updated_rows), n_tokens),
            "change": row_deltas,
        }
    )


def _score_partition(
    shared: Broadcast, segments: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in iter_rows(segments):
        network = shared.value
        doc_indices = np.arange(len(segment["n_words"]), dtype=np.int32)
        tokens, offsets = _get_leaf_tokens(segment, doc_indices, network)
        log_probs = np.zeros(len(doc_indices))
        for batch in window_batches(
            tokens, offsets, network.shape, _SCORING_BATCH_TOKENS
        ):
            np.add.at(log_probs, batch.documents, network.log_probabilities(batch))
        columns = [
            np.full(len(doc_indices), segment["segment"].as_py()),
            doc_indices,
            np.diff(offsets),
            log_probs / math.log(10),
        ]
        yield pa.record_batch(columns, ["segment", "place", "n_subwords", "score"])


def _build_count_requests(
    buckets: int, segments: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in iter_rows(segments):
        term_bytes = cell_to_numpy(segment["terms"], np.uint8)
        offsets = word_offsets(term_bytes)
        term_buckets = _hash_terms(term_bytes, offsets) % buckets
        term_ids = np.argsort(
            term_buckets.astype(np.min_scalar_type(buckets)), kind="stable"
        ).astype(np.int32)
        bucket_ids, bucket_sizes = np.unique(
            term_buckets.astype(np.int64), return_counts=True
        )
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        payload = {
            "slots": cut(term_ids, bucket_offsets),
            "terms": cut(
                joined(cut(term_bytes, offsets).take(term_ids)),
                lengths_to_offsets(np.diff(offsets)[term_ids])[bucket_offsets],
            ),
            "counts": cut(
                cell_to_numpy(segment["term_counts"])[term_ids], bucket_offsets
            ),
        }
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "asking": np.full(len(bucket_ids), segment["segment"].as_py()),
                **payload,
            }
        )


def _hash_terms(term_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a tabulation hash of each term by summing a random table entry for each pair of adjacent bytes."""
    table = np.random.default_rng(0).integers(2**32, size=2**16, dtype=np.uint32)
    byte_pairs = term_bytes.astype(np.uint16) << 8 | np.roll(term_bytes, -1)
    return np.add.reduceat(table.take(byte_pairs), offsets[:-1], dtype=np.uint32)


def _lookup_corpus_counts(
    questions: DataFrame, n_requesters: int, fan_in: int
) -> DataFrame:
    """Return the corpus counts of each request's terms, tree-aggregating via relays above `fan_in` requesters."""
    if n_requesters <= fan_in:
        return questions.groupBy("bucket").applyInArrow(
            _build_bucket_responses, _RESPONSE_SCHEMA
        )
    n_relays = math.ceil(n_requesters / fan_in)
    salted_df = materialize(
        questions.withColumn("relay", pmod(xxhash64("asking"), lit(n_relays)))
    )
    by_relay = salted_df.groupBy("bucket", "relay")
    responses_df = _lookup_corpus_counts(
        by_relay.applyInArrow(_merge_relay_requests, _REQUEST_SCHEMA), n_relays, fan_in
    )
    return by_relay.cogroup(responses_df.groupBy("bucket", "asking")).applyInArrow(
        _split_relay_response, _RESPONSE_SCHEMA
    )


class _RequestPool:
    """The count requests for one bucket, aggregated into distinct `terms` and their summed `counts`."""

    def __init__(self, questions: pa.Table):
        # Sort so that a relay gets the same term order when merging requests and when splitting the response.
        self._questions = questions.sort_by("asking")
        term_bytes = joined(self._questions["terms"].combine_chunks())
        encoded = cut(term_bytes, word_offsets(term_bytes)).dictionary_encode()
        self.terms = encoded.dictionary
        self._places = encoded.indices.to_numpy()
        # Segments send int32 counts and relays send int64 counts.
        count_bytes = joined(self._questions["counts"].combine_chunks())
        partial_counts = count_bytes.view(f"i{len(count_bytes) // len(self._places)}")
        self.counts = np.bincount(self._places, partial_counts).astype(np.int64)

    def answers(self, totals: np.ndarray, n_terms: int) -> pa.Table:
        """Build one response per requester with its terms' `totals`. Only the first row carries `n_terms`."""
        requests = self._questions.select(["bucket", "asking", "slots"])
        offsets = lengths_to_offsets(
            pc.binary_length(requests["slots"]).to_numpy()
            // np.dtype(np.int32).itemsize
        )
        responses = requests.append_column("counts", cut(totals[self._places], offsets))
        return responses.append_column(
            "n_terms", pa.array(np.pad([n_terms], (0, len(requests) - 1)))
        )


def _build_bucket_responses(questions: pa.Table) -> pa.Table:
    pool = _RequestPool(questions)
    return pool.answers(pool.counts, np.count_nonzero(pool.counts))


def _merge_relay_requests(questions: pa.Table) -> pa.Table:
    """Merge the requests assigned to a relay into a single request from that relay."""
    pool = _RequestPool(questions)
    bucket = questions["bucket"][0].as_py()
    relay = questions["relay"][0].as_py()
    term_ids = np.arange(len(pool.terms), dtype=np.int32)
    return pa.table(
        to_wide_row(
            bucket=bucket,
            asking=relay,
            slots=term_ids,
            terms=joined(pool.terms),
            counts=pool.counts,
        )
    )


def _split_relay_response(questions: pa.Table, answers: pa.Table) -> pa.Table:
    (response,) = iter_rows(answers.to_batches())
    return _RequestPool(questions).answers(
        cell_to_numpy(response["counts"], np.int64), response["n_terms"].as_py()
    )


def _sum_counts_by_document(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Count the known words and sum their add-one log10 corpus counts for each document in a segment."""
    (segment,) = iter_rows(texts.to_batches())
    n_words = segment["n_words"].values.to_numpy()
    term_ids = joined(answers["slots"].combine_chunks(), np.int32)
    log_counts = np.zeros(len(term_ids))
    log_counts[term_ids] = np.log10(
        joined(answers["counts"].combine_chunks(), np.int64) + 1
    )
    doc_indices = np.repeat(np.arange(len(n_words)), n_words)
    word_log_counts = log_counts[cell_to_numpy(segment["words"])]
    sums = to_wide_row(
        segment=segment["segment"].as_py(),
        n_terms=int(answers["n_terms"].to_numpy().sum()),
        **{name: segment[name].values for name in ("doc_id", "training", "n_words")},
        n_known=pa.array(
            np.bincount(doc_indices[word_log_counts > 0], minlength=len(n_words))
        ),
        log_counts=pa.array(
            np.bincount(doc_indices, word_log_counts, len(n_words)), pa.float64()
        ),
    )
    return pa.table(sums)

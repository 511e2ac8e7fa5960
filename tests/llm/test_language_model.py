import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, reverse

from castlake.llm import language_model, queries
from castlake.llm.attention import AttentionNetwork, ModelConfig, window_batches
from castlake.llm.corpus import in_fold, read_table
from castlake.llm.subwords import subwords, tokenizer_path
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_whitespace,
)

MODEL_SHAPE = ModelConfig(width=6, window=8, overlap=3)
VOCAB_SIZE = 46


def make_random_network():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(rng.integers(0, 100, VOCAB_SIZE), MODEL_SHAPE)
    network.weights = rng.normal(0, 0.5, network.weights.shape)
    return network


def compute_log_probability(network, tokens):
    batches = window_batches(
        np.append(tokens, 0), np.array([0, len(tokens)]), network.shape, 1000
    )
    return sum(network.log_probabilities(batch).sum() for batch in batches)


def scored(spark, rows, is_training):
    segments = language_model.encode_corpus(
        documents(spark, rows), is_training, tokenizer_path(), segment_bytes=2000
    )
    return language_model.score_documents(
        segments, language_model.train(segments)
    ).collect()


def test_windows_target_each_token_once_and_respect_document_boundaries():
    ids = np.append(np.arange(1, 40), 0)
    bounds = np.array([0, 1, 6, 17, 40])
    batches = list(window_batches(ids, bounds, MODEL_SHAPE, 12))
    targets = [
        batch.tokens[:, -MODEL_SHAPE.stride :][batch.scored] for batch in batches
    ]
    assert np.concatenate(targets).tolist() == ids.tolist()
    for batch in batches:
        assert (
            (batch.tokens == 0) | (batch.tokens > bounds[batch.documents, None])
        ).all()


@pytest.mark.parametrize("length", [1, 4, 5, 13])
def test_next_token_distribution_is_normalized_and_causal(length):
    network = make_random_network()
    prefix = np.arange(1, length + 1)
    log_probs = [
        compute_log_probability(network, np.append(prefix, token))
        for token in range(VOCAB_SIZE)
    ]
    assert np.logaddexp.reduce(log_probs) == pytest.approx(
        compute_log_probability(network, prefix)
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    (batch,) = window_batches(
        rng.integers(0, VOCAB_SIZE, 60), np.array([0, 22, 60]), MODEL_SHAPE, 1000
    )
    gradient = np.zeros_like(network.weights)
    rows, values = network.gradient(batch)
    gradient[rows] = values
    baseline = network.log_probabilities(batch).sum()
    for index in np.ndindex(gradient.shape):
        network.weights[index] += 1e-7
        assert (
            baseline - network.log_probabilities(batch).sum()
        ) / 1e-7 == pytest.approx(gradient[index], abs=1e-3)
        network.weights[index] -= 1e-7


def test_attention_learns_context_beyond_previous_token():
    # Each random symbol recurs (offset by 4) after a filler token, so predicting it requires attention.
    rng = np.random.default_rng(2)
    symbols = rng.integers(3, 7, 40_000)
    ids = np.column_stack(
        [symbols, np.full_like(symbols, 1), symbols + 4, np.full_like(symbols, 2)]
    ).ravel()
    network = AttentionNetwork(np.bincount(ids), ModelConfig())
    tokens = network.tree.leaf_of_id[ids]
    for batch in window_batches(
        tokens, np.array([4000, len(tokens)]), network.shape, 500, rng
    ):
        network.learn(batch, language_model.LEARNING_RATE)
    assert -compute_log_probability(network, tokens[:4000]) / 1000 < 1.2 * math.log(4)


def test_unigram_baseline_matches_reference_on_edge_cases(spark):
    rows = make_edge_case_documents() + [
        (100 + seed, generate_text(seed, 200)) for seed in range(20)
    ]
    tokenized = [(doc_id, [*tokenize_whitespace(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id is not None and doc_id % 3
        for token in tokens
    )
    total = counts.total()

    def expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(base_score, 3),
        )

    result = scored(spark, rows, col("doc_id") % 3 != 0)
    actual = (
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 3),
        )
        for row in result
    )
    assert Counter(actual) == Counter(expected_row(*document) for document in tokenized)
    scores = {row.doc_id: row.score for row in result}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[1] == pytest.approx(scores[2], rel=1e-4)


def test_unigram_baseline_is_independent_of_fan_in(spark):
    rows = make_edge_case_documents() + [
        (100 + seed, f"everywhere {generate_text(seed, 200)}") for seed in range(20)
    ]
    is_training = col("doc_id") % 3 != 0
    segments = language_model.encode_corpus(
        documents(spark, rows), is_training, tokenizer_path(), segment_bytes=2000
    )
    assert segments.count() > 3 * 3
    expected_df = language_model.score_unigram_baseline(segments)
    actual_df = language_model.score_unigram_baseline(segments, fan_in=3)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_corpus_of_null_and_blank_documents(spark):
    result = scored(spark, [(1, None), (2, ""), (3, " ")], lit(True))
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in result] == [
        (1, 1, 3)
    ] * 3
    assert [row.base_score for row in result] == pytest.approx([math.log10(4 / 5)] * 3)


def test_empty_training_set(spark):
    assert scored(spark, [], lit(True)) == []
    (row,) = scored(spark, [(1, "a b")], lit(False))
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(
        -3 * math.log10(subwords(tokenizer_path()).size + 1), rel=1e-4
    )


def test_held_out_text_outscores_reversed_text_and_unigram_baseline(
    spark, sample_dir, tmp_path
):
    corpus = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    reversed_df = corpus.where(in_fold(*queries.LANGUAGE_MODEL_HOLDOUT)).withColumn(
        "text", reverse("text")
    )
    corpus.union(reversed_df).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    scores = (
        queries.language_model_scores(spark, str(tmp_path))
        .where("held_out and n_tokens > 50")
        .toPandas()
    )

    scores_by_doc = scores.sort_values("n_known").groupby("doc_id")
    original_scores = scores_by_doc.last()
    reversed_scores = scores_by_doc.first()
    assert (original_scores.score > reversed_scores.score).all()
    # A unigram model over subwords scores about -2.4.
    assert original_scores.score.sum() / original_scores.n_subwords.sum() > -2.0

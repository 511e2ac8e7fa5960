"""Text quality classification using an additive model over character, word and line features."""

import math
import operator
import string
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from castlake.llm.additive import AdditiveModel, BoostingParams, fit_additive_model
from castlake.llm.batches import of_texts
from castlake.llm.corpus import sample_labelled_documents, spread

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 50_000

# Each byte class produces one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "dividers": b"|/\\_=~",
    "symbols": b"#$%&*+@^",
    "brackets": b"<>[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "log_line_words",
    "repeated_lines",
    "finished_lines",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict `label` from the full text of at most `max_training_rows` labelled documents.

    Features are extracted on the executors, so training only collects `FEATURES` for each row. Rows with a null
    id or label are ignored. If there are no labels, every score is 0.5 and every document is kept.
    """
    sample_df = sample_labelled_documents(documents, labels, label, max_training_rows)
    features = of_texts(documents.sparkSession, _extract_feature_batch, "array<double>")
    features_df = sample_df.select(
        "doc_id", "label", features.alias("features")
    ).distinct()
    examples = (
        features_df.orderBy("doc_id", "features").limit(max_training_rows).toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def quality_score(spark: SparkSession, model: AdditiveModel) -> Column:
    """Return the probability that the full `text` is high quality. Null text is scored as an empty string."""
    return of_texts(spark, partial(_score_batch, model), "double")


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. A row's score depends only on its text."""
    return spread(documents).filter(
        quality_score(documents.sparkSession, model) >= threshold
    )


def measure(text: bytes) -> list[float]:
    """Compute the language-independent `FEATURES` of a text. All features are zero for empty text."""
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_trigrams = max(len(words) - 2, 0)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct_trigrams = len(set(map(hash, zip(words, words[1:], words[2:]))))
    return [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_trigrams - distinct_trigrams) / n_words,
        math.log1p(len(words) / n_lines),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    ]


def _extract_feature_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [measure(text) for text in texts.to_pylist()], pa.list_(pa.float64())
    )


def _score_batch(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        model.probabilities(np.array([measure(text) for text in texts.to_pylist()]))
    )

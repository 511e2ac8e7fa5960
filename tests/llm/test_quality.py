from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from castlake.llm import quality, queries
from castlake.llm.additive import BoostingParams, fit_additive_model
from castlake.llm.corpus import in_fold, read_table
from tests.llm.samples import documents, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = features[:, 1] * features[:, 3] > 0

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingParams(pairs=1)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(pairwise_model) > 0.95
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=0))
        )
        < 0.6
    )


def test_model_learns_non_monotonic_feature_effect():
    features = np.random.default_rng(1).normal(size=(2000, 2))
    model = fit_additive_model(features, np.abs(features[:, 0]) < 0.7)
    assert (
        model.probabilities(np.array([[-2, 0], [0, 0], [2, 0]])) > 0.5
    ).tolist() == [False, True, False]


def test_held_out_accuracy(spark, large_dir):
    scored = (
        queries.quality_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.98


@pytest.mark.parametrize(
    ("query", "label", "holdout"),
    [
        (queries.quality_scores, "quality", queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_HOLDOUT),
    ],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, holdout
):
    flipped = when(in_fold(*holdout), 1 - col(label)).otherwise(col(label))
    read_table(spark, sample_dir, "labels").withColumn(label, flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, sample_dir).collect()
    )


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    good_rows = [(100 + seed, generate_text(seed, 30 + seed)) for seed in range(80)]
    bad_rows = [
        (200 + seed, generate_text(seed, 30 + seed).replace(" ", " ### "))
        for seed in range(40)
    ]
    labels = (
        [(row[0], 1) for row in good_rows]
        + [(row[0], 0) for row in bad_rows]
        + [(None, 1), (4, None), (8, 1), (8, 0)]
    )
    corpus = documents(spark, good_rows + bad_rows + make_edge_case_documents())
    model = quality.fit_quality_model(
        corpus, spark.createDataFrame(labels, LABEL_SCHEMA)
    )

    scores = corpus.select("doc_id", quality.quality_score(spark, model)).collect()
    assert len(scores) == corpus.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = quality.filter_by_quality(corpus, model)
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.columns == corpus.columns
    assert (
        id_counts[8] == 2
        and all(id_counts[row[0]] for row in good_rows)
        and not any(id_counts[row[0]] for row in bad_rows)
    )


def test_features_cover_end_of_long_text():
    text = generate_text(0, 50_000).encode()
    assert quality.measure(text) != quality.measure(text + b" ####")
    assert quality.measure(b"") == [0] * len(quality.FEATURES)


def test_keeps_all_documents_when_trained_without_labels(spark):
    model = quality.fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert quality.filter_by_quality(documents(spark, []), model).count() == 0
    assert quality.filter_by_quality(
        documents(spark, make_edge_case_documents()), model
    ).count() == len(make_edge_case_documents())

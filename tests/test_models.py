"""Test model accuracy on held-out data against simple baselines, and check for data leakage."""

from collections import Counter, defaultdict
from itertools import islice, product
from random import Random
from statistics import median
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from castlake.operators.clustering import k_means
from castlake.plans.models import lengths, returns, segments, suggestions, topics
from castlake.sources import tables
from tests.catalogue import event_row, write_tables
from tests.compare import (
    assert_rows_equal,
    load_current_casts,
    create_df,
    memberships,
    query,
    rows,
)

MAX_COUNTS_SQL = "SELECT id, greatest(max(COLUMNS('_available')), 0) FROM silver_characters GROUP BY id ORDER BY id"
TITLED_SPANS_SQL = """
    WITH {{current}}
    SELECT event_id, year(first_day), last_day - first_day, split(lower(min(title)), ' ')[-1]
    FROM spans JOIN current_rows ON id = event_id
    GROUP BY event_id, first_day, last_day
"""
START_YEARS_SQL = """
    WITH {{current}}
    SELECT character_id, list(year(first_day)) FROM casts JOIN spans USING (event_id) GROUP BY ALL
"""


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_segments_converge_and_beat_quantile_baseline(spark, data_dir):
    counts = np.array(rows(query(data_dir, MAX_COUNTS_SQL)))
    points = np.log1p(counts[:, 1:])
    indices = np.arange(len(counts))
    baseline_labels = (
        points.sum(axis=1).argsort(kind="stable").argsort() * 5 // len(points)
    )

    ids, labels, distances = map(
        np.array, zip(*sorted(rows(segments.character_segments(spark, data_dir))))
    )

    centroid_distances = distances_to_centroids(points, labels)
    assert list(ids) == list(counts[:, 0])
    assert set(labels) == set(range(5))
    assert distances == pytest.approx(centroid_distances[indices, labels], abs=1e-8)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    assert np.sum(distances**2) <= np.sum(
        distances_to_centroids(points, baseline_labels)[indices, baseline_labels] ** 2
    )


def test_segments_do_not_depend_on_partitioning(spark, messy_dir):
    characters_df = tables.silver_characters(spark, messy_dir)
    assert_rows_equal(
        segments.cluster_characters(characters_df),
        segments.cluster_characters(characters_df.repartition(7)),
    )


@pytest.mark.parametrize("others, used", [([], 1), ([1.0, 2.0, 3.0, 4.0], 5)])
def test_k_means_uses_one_cluster_for_heavily_duplicated_point(spark, others, used):
    points_df = create_df(
        spark, "id int, x double", list(enumerate([0.0] * 1000 + others))
    )
    _, labels, distances = zip(*rows(k_means(points_df, "id", ["x"], 5)))
    assert (len(set(labels)), max(distances)) == (used, 0)


def test_length_model_beats_median_by_title_word_baseline(spark, large_dir):
    events = rows(query(large_dir, TITLED_SPANS_SQL))
    train_days_by_word = defaultdict(list)
    held_out = {}
    for event_id, year, days, word in events:
        if year < 2010:
            train_days_by_word[word].append(days)
        else:
            held_out[event_id] = (days, word)
    global_median = median(days for _, year, days, _ in events if year < 2010)
    baseline = [
        (
            days,
            (
                median(train_days_by_word[word])
                if word in train_days_by_word
                else global_median
            ),
        )
        for days, word in held_out.values()
    ]

    predictions = rows(lengths.event_length_model(spark, large_dir))

    def mean_absolute_log_error(pairs: list[tuple]) -> float:
        return np.abs(np.diff(np.log1p(pairs))).mean()

    assert sorted(row[:2] for row in predictions) == sorted(
        (event_id, days) for event_id, (days, _) in held_out.items()
    )
    assert mean_absolute_log_error(
        [row[1:] for row in predictions]
    ) <= mean_absolute_log_error(baseline)


@pytest.mark.parametrize("past_events, prediction", [(0, 0.0), (3, 10.0)])
def test_length_model_trains_only_on_events_before_cutoff(
    spark, tmp_path, past_events, prediction
):
    train_rows = [
        event_row(event_id, ["1"], "2009-12-31", "2010-01-10", title="Red War")
        for event_id in range(past_events)
    ]
    test_rows = [
        event_row(10, None, "2010-01-01", "2011-01-01", title="Blue War"),
        event_row(11, ["1"], "TBA"),
    ]
    data_dir = write_tables(tmp_path, silver_events=train_rows + test_rows)
    assert_rows_equal(
        lengths.event_length_model(spark, data_dir), [(10, 365, prediction)]
    )


def test_return_model_auc_beats_recency_baseline(spark, large_dir):
    years_by_member = {
        member: years
        for member, years in rows(query(large_dir, START_YEARS_SQL))
        if min(years) < 2010
    }
    members, past_event_counts, returned, probabilities = zip(
        *rows(returns.character_return_model(spark, large_dir))
    )

    assert sorted(members) == sorted(years_by_member)
    histories = [
        [year for year in years_by_member[member] if year < 2010] for member in members
    ]
    assert list(past_event_counts) == [len(history) for history in histories]
    assert list(returned) == [
        any(2010 <= year <= 2014 for year in years_by_member[member])
        for member in members
    ]
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    assert roc_auc(probabilities, returned) >= roc_auc(
        [max(history) for history in histories], returned
    )


def test_return_model_does_not_leak_future_events(spark, tmp_path):
    rng = Random(6)
    dates = [f"{rng.randrange(1995, 2016)}-06-01" for _ in range(200)]
    history = [
        event_row(event_id, [str(rng.randrange(60))], event_date, event_date)
        for event_id, event_date in enumerate(dates)
    ]
    events_df = tables.silver_events(
        spark, write_tables(tmp_path, silver_events=history)
    )

    def predict_probabilities(df):
        return dict(
            rows(returns.predict_returns(df).select("character_id", "probability"))
        )

    full_history_probabilities = predict_probabilities(events_df)
    assert len(set(full_history_probabilities.values())) > 1
    assert full_history_probabilities == pytest.approx(
        predict_probabilities(events_df.filter(col("start_at") < "2010"))
    )


def test_recommendation_hit_rate_beats_cooccurrence_baseline(spark, large_dir):
    casts = load_current_casts(large_dir)
    held_out = {
        event_id: sorted(cast)[event_id % len(cast)]
        for event_id, cast in casts.items()
        if len(cast) >= 4
    }
    train_casts = {
        event_id: cast - {held_out.get(event_id)} for event_id, cast in casts.items()
    }
    member_index = {
        member: i for i, member in enumerate(sorted(set().union(*train_casts.values())))
    }
    indexed_casts = {
        event_id: [member_index[member] for member in cast]
        for event_id, cast in train_casts.items()
    }
    cooccurrence = np.zeros((len(member_index), len(member_index)), dtype=np.int32)
    for cast in indexed_casts.values():
        cooccurrence[np.ix_(cast, cast)] += 1

    def recommend_baseline(cast: list[int]) -> list[int]:
        scores = cooccurrence[cast].sum(axis=0)
        scores[cast] = -1
        return list(np.argsort(-scores, kind="stable")[:10])

    recommendations = defaultdict(list)
    for row in sorted(suggestions.cast_recommendations(spark, large_dir).collect()):
        assert (row.hidden_id, row.hit) == (
            held_out[row.event_id],
            row.character_id == held_out[row.event_id],
        )
        recommendations[row.event_id].append(row)

    assert recommendations.keys() == held_out.keys()
    for event_id, ranking in recommendations.items():
        assert [row.place for row in ranking] == list(range(1, 11))
        assert ranking == sorted(ranking, key=lambda row: -row.score)
        assert len({row.character_id for row in ranking} - train_casts[event_id]) == 10
    hits = sum(row.hit for ranking in recommendations.values() for row in ranking)
    assert hits >= sum(
        member_index.get(member) in recommend_baseline(indexed_casts[event_id])
        for event_id, member in held_out.items()
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(7)
    member_ids = [f"{i:02}" for i in range(90)]
    casts = dict(
        enumerate(
            set(rng.sample(member_ids, size)) | {"hub"}
            for size in [85, 60, 40] + [3] * 60
        )
    )
    memberships_df = memberships(spark, casts)
    teams_df = suggestions.fit_teams(memberships_df)
    event_counts = Counter(member for cast in casts.values() for member in cast)
    members_by_team = defaultdict(set)
    for row in teams_df.collect():
        members_by_team[row.level, row.label].add(row.item)

    def get_top_candidates(cast: set[str]) -> list[str]:
        scored_candidates = sorted(
            (
                -len(team & cast)
                / len(cast)
                * event_counts[member]
                / sum(map(event_counts.get, team - cast)),
                member,
            )
            for team in members_by_team.values()
            for member in team - cast
        )
        return list(dict.fromkeys(member for _, member in scored_candidates))[:10]

    expected = [
        (event_id, *entry)
        for event_id, cast in casts.items()
        for entry in enumerate(get_top_candidates(cast), start=1)
    ]
    assert_rows_equal(
        suggestions.recommend_members(teams_df, memberships_df, 10).select(
            "group", "place", "candidate"
        ),
        expected,
    )


def test_member_seen_only_in_holdout_is_never_recommended(spark):
    casts = {0: set("abcd"), 4: set("abcd"), 5: set("be")}
    evaluation_df = suggestions.evaluate_recommendations(memberships(spark, casts))
    assert_rows_equal(
        evaluation_df.select("event_id", "hidden_id", "character_id"),
        [(0, "a", "e"), (4, "a", "e")],
    )


def test_recommendations_fall_back_to_popularity_without_cooccurrence(spark):
    memberships_df = memberships(spark, {1: {"a"}, 2: {"b"}, 3: {"c"}, 4: {"c"}})
    recommendations_df = suggestions.recommend_members(
        suggestions.fit_teams(memberships_df), memberships_df, 1
    )
    assert_rows_equal(
        recommendations_df.select("group", "candidate"),
        [(1, "c"), (2, "c"), (3, "a"), (4, "a")],
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = Random(8)
    stems = ["sea", "war", "sky"]

    def make_description(stem: str) -> str:
        return f"<b>The</b> tale of {' '.join(stem + letter for letter in rng.sample('abcdefghijkl', 5))}."

    topic_rows = [
        event_row(i, [], description=make_description(stems[i % 3])) for i in range(300)
    ]
    no_topic_rows = [
        event_row(-i, [], description=text)
        for i, text in enumerate([None, "", "The tale"], start=1)
    ]
    events_df = tables.silver_events(
        spark, write_tables(tmp_path, silver_events=topic_rows + no_topic_rows)
    )

    assignments = {
        row.event_id: row for row in topics.assign_topics(events_df, k=3).collect()
    }

    assert [tuple(assignments[-i])[1:] for i in (1, 2, 3)] == [(None, None, None)] * 3
    assert all(
        {word[:3] for word in assignments[i].top_words} == {stems[i % 3]}
        for i in range(300)
    )


def test_topic_model_finds_dominant_and_rare_topics_in_large_vocabulary(
    spark, tmp_path
):
    rng = Random(9)
    noise_words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 270_000)
    ]
    true_topics = ["sea"] * 4000 + ["war"] * 3000 + ["sky"] * 3000
    docs = [
        [f"{stem}x{letter}" for letter in rng.sample(ascii_lowercase, 20)]
        for stem in true_topics
    ]
    for noise_word in noise_words:
        for doc in rng.sample(docs, 4):
            doc.append(noise_word)
    # Each of these words appears in only three descriptions.
    rare_docs = [
        [
            f"rare{word}"
            for word_idx, word in enumerate(noise_words[:60])
            if (word_idx + doc_idx) % 6 < 3
        ]
        for doc_idx in range(6)
    ]
    events = [
        event_row(event_id, [], description=" ".join(tokens))
        for event_id, tokens in enumerate(docs + rare_docs)
    ]

    assignments_df = topics.assign_topics(
        tables.silver_events(spark, write_tables(tmp_path, silver_events=events)), k=4
    )

    assignments = sorted(rows(assignments_df.select("event_id", "topic")))
    pair_counts = Counter(
        zip(true_topics + ["rare"] * 6, (topic for _, topic in assignments))
    )
    top_pairs = dict(pair_counts.most_common(4))
    assert (
        len({true_topic for true_topic, _ in top_pairs})
        == len({topic for _, topic in top_pairs})
        == 4
    )
    assert sum(top_pairs.values()) == len(events)


def test_topic_sizes_are_balanced_on_sample_data(spark, large_dir):
    sizes = Counter(
        row.topic for row in topics.event_topics(spark, large_dir).dropna().collect()
    )
    assert len(sizes) == 10
    assert (
        0.01
        < min(sizes.values()) / sizes.total()
        < max(sizes.values()) / sizes.total()
        < 0.25
    )


def test_recommendations_use_all_members_of_large_cast_without_pair_explosion(spark):
    large_cast = {f"{i:05}" for i in range(20_000)}
    memberships_df = memberships(
        spark,
        {1: large_cast, 2: large_cast}
        | {event_id: {f"popular{event_id % 20}"} for event_id in range(3, 99)},
    )
    team_sizes_df = (
        suggestions.fit_teams(memberships_df)
        .groupBy("level", "label")
        .count()
        .drop("label")
    )
    assert_rows_equal(
        team_sizes_df, [(0, len(large_cast) + 20), (1, len(large_cast)), *[(1, 1)] * 20]
    )
    assert_rows_equal(
        suggestions.evaluate_recommendations(memberships_df)
        .filter("hit")
        .select("event_id", "place"),
        [(1, 1), (2, 1)],
    )

"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from castlake.plans.estimates import sketches
from tests.compare import query, rows

DISTINCT_CHARACTERS_SQL = """
    WITH {{entries}}
    SELECT
        unnest(['year', 'decade', 'all']) AS level,
        unnest([event_year, event_year // 10 * 10, NULL]) AS period_start,
        character_id
    FROM entry_years
    WHERE character_id IS NOT NULL
"""
EVENT_DURATIONS_SQL = """
    WITH {{entries}}
    SELECT uploaded_at, year(start_date) // 10 * 10, list(event_days ORDER BY event_days)
    FROM dated_events
    WHERE event_days IS NOT NULL
    GROUP BY ALL
"""
MEMBER_ENTRIES_SQL = """
    WITH {{entries}}
    SELECT uploaded_at, character_id, count(*), (sum(count(*)) OVER (PARTITION BY uploaded_at))::BIGINT
    FROM entries
    WHERE character_id <> ''
    GROUP BY uploaded_at, character_id
"""


@pytest.fixture(params=["large_dir", "messy_dir"])
def folder(request) -> str:
    """Return the path to either a dataset too large for the sketches to be exact or one with dirty data."""
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_three_percent(spark, folder):
    counts_sql = f"SELECT level, period_start, count(DISTINCT character_id) FROM ({DISTINCT_CHARACTERS_SQL}) GROUP BY ALL"
    exact = {row[:2]: row[2] for row in rows(query(folder, counts_sql))}
    estimates = {
        row[:2]: row[2]
        for row in rows(sketches.approx_active_characters(spark, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    durations_by_group = {
        row[:2]: row[2] for row in rows(query(folder, EVENT_DURATIONS_SQL))
    }
    estimates = {
        row[:2]: row[2:]
        for row in rows(sketches.approx_event_length_quantiles(spark, folder))
    }
    assert estimates.keys() == durations_by_group.keys()
    for group, (event_count, *quantiles) in estimates.items():
        durations = durations_by_group[group]
        tolerance = event_count / 1000 + 1
        assert event_count == len(durations)
        for q, duration in zip(sketches.QUANTILES.values(), quantiles):
            assert duration in durations
            assert (
                bisect_left(durations, duration) + 1 - tolerance
                <= q * event_count
                <= bisect_right(durations, duration) + tolerance
            )


def test_approx_frequent_members_include_heavy_hitters_and_exclude_rare_members(
    spark, folder
):
    exact = {row[:2]: row[2:] for row in rows(query(folder, MEMBER_ENTRIES_SQL))}
    estimates = {
        row[:2]: row[2:]
        for row in rows(sketches.approx_frequent_members(spark, folder))
    }

    def get_frequent_members(min_support: float) -> set[tuple]:
        return {
            member
            for member, (count, total) in exact.items()
            if count >= min_support * total
        }

    assert (
        get_frequent_members(0.005) <= estimates.keys() <= get_frequent_members(0.004)
    )
    for member, (estimate, total) in estimates.items():
        assert exact[member] == (pytest.approx(estimate, abs=0.0005 * total), total)

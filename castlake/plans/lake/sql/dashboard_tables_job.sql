WITH {{gold}}
SELECT
    uploaded_at,
    if(metric = 'total_event_days', 'event_days', 'appearances') AS chart,
    character_name,
    NULL::INTEGER AS event_year,
    metric,
    value
FROM q1
UNPIVOT INCLUDE NULLS (
    value
    FOR metric IN (comics_available, events_available, stories_available, series_available, total_event_days)
)
UNION ALL
SELECT uploaded_at, 'characters_per_year', NULL, event_year, 'distinct_characters', distinct_characters
FROM q2
UNION ALL
SELECT
    uploaded_at,
    'heatmap',
    character_name,
    event_year // 10 * 10,
    'distinct_events',
    sum(distinct_events)::BIGINT
FROM q3
GROUP BY ALL

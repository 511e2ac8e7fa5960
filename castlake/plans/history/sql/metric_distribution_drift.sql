WITH {{standing}},
counts AS (
    SELECT metric, uploaded_at, previous_at, next_at, value
    FROM (FROM silver_characters JOIN steps USING (uploaded_at))
    UNPIVOT INCLUDE NULLS (
        value
        FOR metric IN (comics_available, events_available, stories_available, series_available)
    )
),
sides AS (
    SELECT metric, uploaded_at, value, value AS newer, NULL AS older
    FROM counts
    WHERE previous_at IS NOT NULL
    UNION ALL
    SELECT metric, next_at, value, NULL, value
    FROM counts
    WHERE next_at IS NOT NULL
),
gaps AS (
    SELECT
        *,
        count(newer) OVER up_to / nullif(count(newer) OVER whole, 0)
            - count(older) OVER up_to / nullif(count(older) OVER whole, 0) AS gap
    FROM sides
    WINDOW
        whole AS (PARTITION BY metric, uploaded_at),
        up_to AS (PARTITION BY metric, uploaded_at ORDER BY value)
)
SELECT
    metric,
    uploaded_at,
    count(newer) AS value_count,
    quantile_disc(newer, 0.5) AS median,
    max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL

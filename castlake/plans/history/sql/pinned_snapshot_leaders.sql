WITH pinned AS (
    SELECT
        uploaded_at,
        id,
        min(name) AS name,
        max(comics_available) AS comics_available,
        max(events_available) AS events_available,
        max(stories_available) AS stories_available,
        max(series_available) AS series_available
    FROM silver_characters
    WHERE uploaded_at = (SELECT max(uploaded_at) FROM silver_characters WHERE uploaded_at <= 1713000000)
    GROUP BY ALL
)
SELECT
    metric,
    (row_number() OVER (PARTITION BY metric ORDER BY value DESC, id))::INTEGER AS place,
    uploaded_at,
    id,
    name,
    value
FROM pinned
UNPIVOT (value FOR metric IN (comics_available, events_available, stories_available, series_available))
QUALIFY place <= 10

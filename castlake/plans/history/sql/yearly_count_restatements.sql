WITH {{entries}},
steps AS (
    SELECT uploaded_at, lag(uploaded_at) OVER (ORDER BY uploaded_at) AS previous_at
    FROM (SELECT DISTINCT uploaded_at FROM silver_events)
    QUALIFY previous_at IS NOT NULL
),
active AS (
    SELECT DISTINCT uploaded_at, event_year, character_id
    FROM entry_years
    WHERE character_id IS NOT NULL
),
newer AS (
    SELECT active.*
    FROM active
    JOIN steps USING (uploaded_at)
),
older AS (
    SELECT steps.uploaded_at, event_year, character_id
    FROM active
    JOIN steps ON active.uploaded_at = previous_at
)
SELECT
    uploaded_at,
    event_year,
    count(older.character_id) AS previous_count,
    count(newer.character_id) AS current_count,
    count(*) FILTER (older.character_id IS NULL) AS gained,
    count(*) FILTER (newer.character_id IS NULL) AS lost
FROM newer
FULL JOIN older USING (uploaded_at, event_year, character_id)
GROUP BY ALL
HAVING gained + lost > 0

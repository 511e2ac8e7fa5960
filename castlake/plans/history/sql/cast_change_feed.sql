WITH {{entries}},
steps AS (
    SELECT
        event_id,
        uploaded_at,
        lag(uploaded_at) OVER (PARTITION BY event_id ORDER BY uploaded_at) AS previous_at
    FROM (SELECT DISTINCT id AS event_id, uploaded_at FROM silver_events)
    QUALIFY previous_at IS NOT NULL
)
SELECT
    s.uploaded_at,
    s.event_id,
    character_id,
    if(max(e.uploaded_at) = s.uploaded_at, 'joined', 'left') AS change,
    previous_at
FROM steps s
JOIN entries e ON e.event_id = s.event_id AND e.uploaded_at IN (s.uploaded_at, previous_at)
WHERE character_id <> ''
GROUP BY s.uploaded_at, s.event_id, character_id, previous_at
HAVING count(DISTINCT e.uploaded_at) = 1

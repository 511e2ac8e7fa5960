WITH {{entries}},
spans AS (
    SELECT
        uploaded_at,
        id,
        min(least(start_date, end_date)) FILTER (event_days IS NOT NULL) AS first_day,
        max(greatest(start_date, end_date)) FILTER (event_days IS NOT NULL) AS last_day
    FROM dated_events
    GROUP BY ALL
)
SELECT
    n.uploaded_at,
    n.id AS event_id,
    o.uploaded_at AS previous_at,
    o.first_day AS old_first_day,
    o.last_day AS old_last_day,
    n.first_day,
    n.last_day,
    CASE
        WHEN o.first_day IS NULL THEN 'dated'
        WHEN n.first_day IS NULL THEN 'undated'
        WHEN n.first_day <> o.first_day THEN 'moved'
        WHEN n.last_day > o.last_day THEN 'extended'
        ELSE 'shortened'
    END AS kind
FROM spans n
ASOF JOIN spans o ON o.id = n.id AND n.uploaded_at > o.uploaded_at
WHERE n.first_day IS DISTINCT FROM o.first_day OR n.last_day IS DISTINCT FROM o.last_day

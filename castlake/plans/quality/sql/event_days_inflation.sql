WITH {{entries}},
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY uploaded_at, character_id, event_id ORDER BY event_days DESC) AS nth
    FROM entries
    WHERE character_id <> '' AND event_days IS NOT NULL
)
SELECT
    uploaded_at,
    character_id,
    sum(event_days)::BIGINT AS counted_days,
    (sum(event_days) FILTER (nth = 1))::BIGINT AS true_days,
    count(*) - count(DISTINCT event_id) AS extra_entries
FROM numbered
GROUP BY ALL
HAVING extra_entries > 0

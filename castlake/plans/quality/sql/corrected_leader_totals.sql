WITH {{standing}},
{{entries}},
leaders AS (
    SELECT
        *,
        id::VARCHAR AS character_id,
        (row_number() OVER (PARTITION BY uploaded_at ORDER BY comics_available DESC, id))::INTEGER AS place
    FROM standing
    QUALIFY place <= 10
),
lengths AS (
    SELECT uploaded_at, character_id, event_id, max(event_days) FILTER (event_days >= 0) AS days
    FROM entries
    GROUP BY ALL
)
SELECT
    uploaded_at,
    place,
    id,
    name,
    comics_available,
    count(event_id) AS events,
    count(event_id) - count(days) AS undated_events,
    coalesce(sum(days), 0)::BIGINT AS event_days
FROM leaders
LEFT JOIN lengths USING (uploaded_at, character_id)
GROUP BY ALL

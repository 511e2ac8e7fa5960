WITH {{entries}},
stated AS (
    SELECT uploaded_at, id, id::VARCHAR AS character_id, max(events_available) AS reported
    FROM silver_characters
    GROUP BY ALL
)
SELECT uploaded_at, id, reported, count(DISTINCT event_id) AS listed, reported - listed AS difference
FROM stated
LEFT JOIN entries USING (uploaded_at, character_id)
GROUP BY uploaded_at, id, reported
HAVING reported IS DISTINCT FROM listed

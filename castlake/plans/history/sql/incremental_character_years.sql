WITH {{entries}}
SELECT character_id, event_year, count(DISTINCT event_id) AS distinct_events
FROM entry_years
JOIN (
    SELECT id AS event_id, max(uploaded_at) AS uploaded_at
    FROM silver_events
    GROUP BY id
) USING (event_id, uploaded_at)
WHERE character_id <> ''
GROUP BY ALL

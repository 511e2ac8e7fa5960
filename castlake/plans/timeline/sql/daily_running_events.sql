WITH {{current}},
days AS (
    SELECT min(first_day) + unnest(generate_series(0, max(last_day) - min(first_day)))::INTEGER AS day
    FROM spans
)
SELECT
    day AS calendar_date,
    count(DISTINCT event_id) FILTER (day = first_day) AS started,
    count(DISTINCT event_id) AS running,
    count(DISTINCT character_id) AS active_characters
FROM days
LEFT JOIN running_days USING (day)
LEFT JOIN casts USING (event_id)
GROUP BY day

WITH {{current}},
loads AS (
    SELECT character_id, day, count(*) AS running, count(*) FILTER (day = first_day) AS started
    FROM casts
    JOIN running_days USING (event_id)
    GROUP BY ALL
)
SELECT
    character_id,
    sum(started)::BIGINT AS events,
    max(running) AS peak_events,
    first(day ORDER BY running DESC, day) AS peak_date,
    count(*) FILTER (running > 1) AS crowded_days
FROM loads
GROUP BY ALL

WITH {{current}},
busy_days AS (
    SELECT
        character_id,
        day,
        count(*) FILTER (day = first_day) AS started,
        day - (row_number() OVER (PARTITION BY character_id ORDER BY day))::INTEGER AS run
    FROM casts
    JOIN running_days USING (event_id)
    GROUP BY character_id, day
)
SELECT
    character_id,
    min(day) AS span_start,
    max(day) AS span_end,
    sum(started)::BIGINT AS events,
    (min(day) - lag(max(day)) OVER (PARTITION BY character_id ORDER BY run) - 1)::INTEGER AS idle_days_before
FROM busy_days
GROUP BY character_id, run

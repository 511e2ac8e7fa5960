WITH {{current}},
counts AS (
    SELECT event_year, character_id, count(*) AS events
    FROM casts
    JOIN running_years USING (event_id)
    GROUP BY ALL
),
totals AS (
    SELECT event_year, count(*) AS running
    FROM running_years
    GROUP BY ALL
)
SELECT
    event_year,
    (row_number() OVER (PARTITION BY event_year ORDER BY events DESC, character_id))::INTEGER AS place,
    character_id,
    events,
    events / running AS share
FROM counts
JOIN totals USING (event_year)
QUALIFY place <= 10

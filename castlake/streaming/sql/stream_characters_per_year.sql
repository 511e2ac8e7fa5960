WITH {{entries}}
SELECT
    event_year,
    count(DISTINCT character_id) AS distinct_characters,
    count(DISTINCT event_id) AS distinct_events
FROM entry_years
GROUP BY ALL

WITH {{careers}},
years AS (
    SELECT unnest(generate_series(min(event_year), max(event_year)))::INTEGER AS event_year
    FROM careers
),
moves AS (
    SELECT event_year, debut_year, was_active
    FROM careers
    FULL JOIN (
        SELECT character_id, event_year + 1 AS event_year, true AS was_active
        FROM careers
    ) USING (character_id, event_year)
)
SELECT
    event_year,
    count(debut_year) AS active,
    count(*) FILTER (debut_year = event_year) AS debuts,
    count(debut_year) FILTER (was_active) AS continuing,
    count(*) FILTER (debut_year < event_year AND was_active IS NULL) AS comebacks,
    count(*) FILTER (was_active AND debut_year IS NULL) AS departed
FROM years
LEFT JOIN moves USING (event_year)
GROUP BY event_year

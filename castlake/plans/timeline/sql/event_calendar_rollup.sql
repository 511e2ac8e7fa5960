WITH {{current}},
appearances AS (
    SELECT
        year(first_day)::INTEGER AS start_year,
        start_year // 10 * 10 AS decade,
        character_id,
        CASE
            WHEN row_number() OVER (PARTITION BY event_id) = 1 THEN (last_day - first_day)::INTEGER
        END AS days
    FROM spans
    LEFT JOIN casts USING (event_id)
)
SELECT
    CASE WHEN decade IS NULL THEN 'all' WHEN start_year IS NULL THEN 'decade' ELSE 'year' END AS level,
    decade,
    start_year,
    count(days) AS events,
    count(DISTINCT character_id) AS distinct_characters,
    sum(days)::BIGINT AS total_days,
    quantile_disc(days, 0.5) AS median_days
FROM appearances
GROUP BY ROLLUP (decade, start_year)
HAVING count(*) > 0

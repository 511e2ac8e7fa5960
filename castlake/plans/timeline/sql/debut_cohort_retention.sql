WITH {{careers}},
cohorts AS (
    SELECT debut_year, count(DISTINCT character_id) AS cohort_size
    FROM careers
    GROUP BY ALL
)
SELECT
    debut_year,
    event_year - debut_year AS years_since,
    count(*) AS active,
    cohort_size,
    count(*) / cohort_size AS retention
FROM careers
JOIN cohorts USING (debut_year)
GROUP BY debut_year, event_year, cohort_size

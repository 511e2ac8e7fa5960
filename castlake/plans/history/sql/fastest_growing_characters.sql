WITH {{standing}},
gains AS (
    SELECT
        id,
        arg_min(comics_available, uploaded_at) AS first_count,
        arg_max(comics_available, uploaded_at) AS last_count,
        last_count - first_count AS gain,
        gain::DOUBLE * 86400 / (max(uploaded_at) - min(uploaded_at)) AS gain_per_day
    FROM standing
    WHERE comics_available IS NOT NULL
    GROUP BY id
)
SELECT (row_number() OVER (ORDER BY gain DESC, id))::INTEGER AS place, *
FROM gains
WHERE gain > 0
QUALIFY place <= 100

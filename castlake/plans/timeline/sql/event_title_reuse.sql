WITH {{current}},
titled AS (
    SELECT id AS event_id, min(title) AS title, min(start_date) AS start_date
    FROM current_rows
    GROUP BY id
)
SELECT
    *,
    row_number() OVER in_order AS occurrence,
    lag(event_id) OVER in_order AS previous_event_id,
    (start_date - lag(start_date) OVER in_order)::INTEGER AS days_since_previous
FROM titled
WHERE title IS NOT NULL AND start_date IS NOT NULL
WINDOW in_order AS (PARTITION BY title ORDER BY start_date, event_id)
QUALIFY count(*) OVER (PARTITION BY title) > 1

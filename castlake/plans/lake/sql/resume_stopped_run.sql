WITH {{silver}},
tasks AS (
    SELECT uploaded_at, unnest(['silver_characters', 'silver_events', 'gold', 'dashboard']) AS task
    FROM (SELECT DISTINCT uploaded_at FROM raw_pages)
)
SELECT
    uploaded_at,
    task,
    if(uploaded_at = max(uploaded_at) OVER () AND task <> 'silver_characters', 2, 1) AS attempt,
    CASE task
        WHEN 'silver_characters' THEN (
            SELECT count(*)
            FROM silver_characters s
            WHERE s.uploaded_at = tasks.uploaded_at
        )
        WHEN 'silver_events' THEN (
            SELECT count(*)
            FROM silver_events s
            WHERE s.uploaded_at = tasks.uploaded_at
        )
    END AS silver_rows
FROM tasks

named AS (
    SELECT 'silver_characters' AS table_name, uploaded_at, id, name
    FROM silver_characters
    UNION ALL
    SELECT 'silver_events', uploaded_at, id, title
    FROM silver_events
),
expected AS (
    SELECT unnest(['silver_characters', 'silver_events']) AS table_name, uploaded_at
    FROM (SELECT DISTINCT uploaded_at FROM named)
),
row_counts AS (
    SELECT
        table_name,
        uploaded_at,
        count(id) AS row_count,
        count(id) - count(DISTINCT id) AS repeated_rows,
        count(id) FILTER (coalesce(name, '') = '') AS unnamed_rows,
        lag(count(id)) OVER (PARTITION BY table_name ORDER BY uploaded_at) AS previous_count
    FROM expected
    LEFT JOIN named USING (table_name, uploaded_at)
    GROUP BY table_name, uploaded_at
)

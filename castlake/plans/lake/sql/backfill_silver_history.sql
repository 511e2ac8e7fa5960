WITH {{records}},
kept AS (
    SELECT 'silver_characters' AS table_name, uploaded_at, 'kept' AS origin, id
    FROM silver_characters
    UNION ALL
    SELECT 'silver_events', uploaded_at, 'kept', id
    FROM silver_events
),
buildable AS (
    SELECT 'silver_' || dataset AS table_name, uploaded_at, 'built' AS origin, id
    FROM page_records
    WHERE dataset <> 'event_characters' AND file_name GLOB dataset || '_*.json'
)
SELECT table_name, uploaded_at, origin, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (FROM kept UNION ALL FROM buildable ANTI JOIN kept USING (table_name, uploaded_at))
GROUP BY ALL

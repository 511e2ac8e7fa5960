WITH sightings AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY uploaded_at) AS ordinal
    FROM (
        SELECT 'silver_characters' AS table_name, id, uploaded_at
        FROM silver_characters
        UNION
        SELECT 'silver_events', id, uploaded_at
        FROM silver_events
    )
)
SELECT
    a.table_name,
    a.id,
    a.uploaded_at AS last_before,
    min(b.uploaded_at) AS first_after,
    (min(b.ordinal) - a.ordinal - 1)::INTEGER AS missed
FROM sightings a
JOIN sightings b ON b.table_name = a.table_name AND b.id = a.id AND b.ordinal > a.ordinal
GROUP BY a.table_name, a.id, a.uploaded_at, a.ordinal
HAVING missed > 0

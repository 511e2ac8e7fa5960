WITH {{records}},
dated AS (
    SELECT uploaded_at, file_name, id, modified_at
    FROM page_records
    WHERE dataset = 'characters' AND id IS NOT NULL AND modified_at IS NOT NULL
),
judged AS (
    SELECT
        *,
        EXISTS (
            SELECT 1
            FROM dated AS earlier
            WHERE earlier.id = dated.id
                AND earlier.uploaded_at < dated.uploaded_at
                AND earlier.modified_at > dated.modified_at
        ) AS stale
    FROM dated
)
SELECT uploaded_at, file_name, count(*) AS dated_records, count(*) FILTER (stale) AS stale_records
FROM judged
GROUP BY uploaded_at, file_name
HAVING bool_or(stale)

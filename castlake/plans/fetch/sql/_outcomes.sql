{{requests}},
planned AS (
    SELECT dataset, uploaded_at, file_name, page_offset
    FROM listing_requests
    UNION ALL
    SELECT 'event_characters', uploaded_at, file_name, page_offset
    FROM overflow_requests
),
outcomes AS (
    SELECT
        dataset,
        uploaded_at,
        file_name,
        CASE
            WHEN landed_at IS NULL THEN 'missing'
            WHEN NOT usable THEN 'unusable'
            WHEN stated_offset IS DISTINCT FROM page_offset THEN 'wrong_offset'
        END AS reason
    FROM planned
    LEFT JOIN landed USING (dataset, uploaded_at, file_name)
)

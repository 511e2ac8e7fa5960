WITH {{records}}
SELECT
    dataset,
    uploaded_at,
    event_id,
    id AS record_id,
    count(*) AS copies,
    min(page) AS first_page,
    max(page) AS last_page
FROM page_records
WHERE in_listing AND id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

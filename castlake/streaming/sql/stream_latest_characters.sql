WITH {{records}}
SELECT id, modified_at, uploaded_at, comics_available, name
FROM page_records
WHERE dataset <> 'events' AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY modified_at DESC, uploaded_at DESC, comics_available DESC, name DESC
) = 1

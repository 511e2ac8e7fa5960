WITH {{records}}
SELECT
    uploaded_at,
    file_name,
    position,
    id,
    name,
    description,
    comics_available,
    events_available,
    stories_available,
    series_available
FROM page_records
WHERE dataset = 'characters'

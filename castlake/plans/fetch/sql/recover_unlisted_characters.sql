WITH {{records}}
SELECT
    uploaded_at,
    id,
    name,
    comics_available,
    events_available,
    stories_available,
    series_available,
    count(*) OVER (PARTITION BY uploaded_at, id) AS sightings
FROM (FROM page_records WHERE dataset = 'event_characters' AND id IS NOT NULL)
ANTI JOIN (FROM page_records WHERE dataset = 'characters') USING (uploaded_at, id)
QUALIFY row_number() OVER (
    PARTITION BY uploaded_at,
    id
    ORDER BY
        comics_available DESC,
        events_available DESC,
        stories_available DESC,
        series_available DESC,
        name DESC
) = 1

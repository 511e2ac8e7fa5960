WITH {{standing}},
sightings AS (
    SELECT *, lead(uploaded_at) OVER (PARTITION BY id ORDER BY uploaded_at) AS back_at
    FROM standing
)
SELECT
    steps.uploaded_at,
    id,
    name,
    description,
    comics_available,
    events_available,
    stories_available,
    series_available,
    sightings.uploaded_at AS carried_from
FROM sightings
JOIN steps ON steps.uploaded_at > sightings.uploaded_at AND steps.uploaded_at < back_at

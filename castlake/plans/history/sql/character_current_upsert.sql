WITH {{standing}}
SELECT
    id,
    name,
    description,
    comics_available,
    events_available,
    stories_available,
    series_available,
    min(uploaded_at) OVER (PARTITION BY id) AS first_seen,
    uploaded_at AS last_seen,
    next_at IS NULL AS active
FROM standing
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY id)

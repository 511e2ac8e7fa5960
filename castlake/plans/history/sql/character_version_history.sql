WITH {{standing}},
runs AS (
    SELECT
        *,
        ordinal
            - row_number() OVER (
                PARTITION BY id,
                name,
                description,
                comics_available,
                events_available,
                stories_available,
                series_available
                ORDER BY ordinal
            ) AS run
    FROM standing
)
SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY min(uploaded_at)))::INTEGER AS version,
    name,
    description,
    comics_available,
    events_available,
    stories_available,
    series_available,
    min(uploaded_at) AS valid_from,
    last(next_at ORDER BY ordinal) AS valid_to
FROM runs
GROUP BY id, run, name, description, comics_available, events_available, stories_available, series_available

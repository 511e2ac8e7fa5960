WITH {{entries}}
SELECT
    uploaded_at,
    id,
    start_at,
    end_at,
    CASE
        WHEN (start_at IS NOT NULL AND start_date IS NULL)
            OR (end_at IS NOT NULL AND end_date IS NULL) THEN 'malformed'
        WHEN start_at IS NULL OR end_at IS NULL THEN 'missing'
        WHEN end_date < start_date THEN 'reversed'
        WHEN end_date > make_timestamp(uploaded_at * 1000000)::DATE THEN 'future'
    END AS problem,
    problem <> 'future' AS rejected
FROM dated_events
WHERE problem IS NOT NULL

dated_events AS (
    SELECT
        *,
        try_cast(regexp_extract(start_at, '^\d{4}-\d\d-\d\d') AS DATE) AS start_date,
        try_cast(regexp_extract(end_at, '^\d{4}-\d\d-\d\d') AS DATE) AS end_date,
        (end_date - start_date)::INTEGER AS event_days
    FROM silver_events
),
entries AS (
    SELECT
        uploaded_at,
        id AS event_id,
        member.character_id,
        member.character_name,
        start_date,
        end_date,
        event_days
    FROM (SELECT *, unnest(characters) AS member FROM dated_events)
),
entry_years AS (
    SELECT
        *,
        unnest(
            generate_series(year(least(start_date, end_date)), year(greatest(start_date, end_date)))
        )::INTEGER AS event_year
    FROM entries
    WHERE event_days IS NOT NULL
)

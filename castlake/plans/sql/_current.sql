{{entries}},
current_rows AS (
    SELECT *
    FROM dated_events
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY id)
),
casts AS MATERIALIZED (
    SELECT DISTINCT id AS event_id, member.character_id
    FROM (SELECT id, unnest(characters) AS member FROM current_rows)
    WHERE member.character_id <> ''
),
event_counts AS (
    SELECT character_id, count(*) AS events
    FROM casts
    GROUP BY ALL
),
spans AS (
    SELECT
        id AS event_id,
        min(least(start_date, end_date)) AS first_day,
        max(greatest(start_date, end_date)) AS last_day
    FROM current_rows
    WHERE event_days IS NOT NULL
    GROUP BY ALL
),
running_years AS (
    SELECT event_id, unnest(generate_series(year(first_day), year(last_day)))::INTEGER AS event_year
    FROM spans
),
running_days AS (
    SELECT event_id, first_day, first_day + unnest(generate_series(0, last_day - first_day))::INTEGER AS day
    FROM spans
)

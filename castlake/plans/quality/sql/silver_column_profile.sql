WITH cells AS (
    SELECT
        'silver_characters' AS table_name,
        uploaded_at,
        unnest(
            [
                'id',
                'name',
                'description',
                'comics_available',
                'events_available',
                'stories_available',
                'series_available'
            ]
        ) AS column_name,
        unnest(
            [
                id::VARCHAR,
                name,
                description,
                comics_available::VARCHAR,
                events_available::VARCHAR,
                stories_available::VARCHAR,
                series_available::VARCHAR
            ]
        ) AS cell
    FROM silver_characters
    UNION ALL
    SELECT
        'silver_events',
        uploaded_at,
        unnest(['id', 'title', 'description', 'start_at', 'end_at']),
        unnest([id::VARCHAR, title, description, start_at, end_at])
    FROM silver_events
)
SELECT
    table_name,
    uploaded_at,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    min(size) AS min_value,
    max(size) AS max_value
FROM (
    SELECT
        *,
        if(
            column_name = 'id' OR column_name LIKE '%available', try_cast(cell AS BIGINT), length(cell)
        ) AS size
    FROM cells
)
GROUP BY ALL

WITH contents AS (
    SELECT
        'silver_characters' AS table_name,
        uploaded_at,
        dense_rank() OVER (
            ORDER BY id, name, description, comics_available, events_available, stories_available, series_available
        ) AS content,
        strlen(concat(name, description)) AS text_bytes
    FROM silver_characters
    UNION ALL
    SELECT
        'silver_events',
        uploaded_at,
        dense_rank() OVER (ORDER BY id, title, description, characters, start_at, end_at),
        strlen(concat(title, description, start_at, end_at))
            + coalesce(list_sum([strlen(concat(m.character_name, m.character_id)) FOR m IN characters]), 0)
    FROM silver_events
)
SELECT
    table_name,
    uploaded_at,
    if(row_number() OVER (PARTITION BY table_name ORDER BY uploaded_at DESC) <= 2, 'live', 'archive') AS location,
    count(*) AS row_count,
    count(DISTINCT content) FILTER (uploaded_at = first_at) AS new_contents,
    sum(text_bytes)::BIGINT AS text_bytes
FROM (SELECT *, min(uploaded_at) OVER (PARTITION BY table_name, content) AS first_at FROM contents)
GROUP BY table_name, uploaded_at

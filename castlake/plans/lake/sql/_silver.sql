{{records}},
silver_characters AS (
    SELECT
        uploaded_at,
        id,
        name,
        description,
        comics_available,
        events_available,
        stories_available,
        series_available,
        DATE '2024-05-01' AS run_date
    FROM page_records
    WHERE dataset = 'characters' AND file_name GLOB 'characters_*.json'
),
inline_lists AS (
    SELECT
        uploaded_at,
        event_id,
        list(
            {'character_name': character_name, 'character_id': character_id}
            ORDER BY character_name NULLS FIRST, character_id NULLS FIRST
        ) AS members
    FROM inline_members
    WHERE file_name GLOB 'events_*.json'
    GROUP BY ALL
),
overflow_lists AS (
    SELECT
        uploaded_at,
        event_id,
        list(
            {'character_name': character_name, 'character_id': character_id}
            ORDER BY character_name NULLS FIRST, character_id NULLS FIRST
        ) AS members
    FROM overflow_members
    GROUP BY ALL
),
silver_events AS (
    SELECT
        r.uploaded_at,
        id,
        record ->> '$.title' AS title,
        description,
        coalesce(o.members, i.members) AS characters,
        record ->> '$.start' AS start_at,
        record ->> '$.end' AS end_at,
        DATE '2024-05-01' AS run_date
    FROM page_records r
    LEFT JOIN inline_lists i ON i.uploaded_at = r.uploaded_at AND i.event_id = r.id
    LEFT JOIN overflow_lists o ON o.uploaded_at = i.uploaded_at AND o.event_id = i.event_id
    WHERE dataset = 'events' AND file_name GLOB 'events_*.json'
)

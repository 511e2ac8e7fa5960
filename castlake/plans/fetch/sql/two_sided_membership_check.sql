WITH {{records}},
by_character AS (
    SELECT DISTINCT
        uploaded_at,
        regexp_extract(item ->> '$.resourceURI', 'events/(\d*)', 1) AS event,
        id::VARCHAR AS member
    FROM (
        SELECT *, unnest(json_extract(record, '$.events.items[*]')) AS item
        FROM page_records
        WHERE dataset = 'characters'
    )
    WHERE event <> ''
),
by_event AS (
    SELECT DISTINCT uploaded_at, event_id::VARCHAR AS event, character_id AS member
    FROM (FROM inline_members UNION ALL FROM overflow_members)
    WHERE character_id <> ''
),
listed_characters AS (
    SELECT uploaded_at, id, max(events_available) AS available
    FROM page_records
    WHERE dataset = 'characters'
    GROUP BY ALL
),
lonely AS (
    SELECT *, 'character_only' AS side
    FROM (FROM by_character EXCEPT FROM by_event)
    UNION ALL
    SELECT *, 'event_only'
    FROM (FROM by_event EXCEPT FROM by_character)
)
SELECT
    l.uploaded_at,
    e.event_id,
    c.id AS character_id,
    side,
    coalesce(
        CASE side
            WHEN 'character_only' THEN e.available > (
                SELECT count(*)
                FROM by_event n
                WHERE n.uploaded_at = l.uploaded_at AND n.event = l.event
            )
            ELSE c.available > (
                SELECT count(*)
                FROM by_character n
                WHERE n.uploaded_at = l.uploaded_at AND n.member = l.member
            )
        END,
        false
    ) AS explained
FROM lonely l
JOIN listed_events e ON e.uploaded_at = l.uploaded_at AND e.event_id::VARCHAR = l.event
JOIN listed_characters c ON c.uploaded_at = l.uploaded_at AND c.id::VARCHAR = l.member

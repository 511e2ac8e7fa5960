{{records}},
listing_requests AS (
    SELECT *, page * 100 AS page_offset, 100 AS page_limit, dataset || '_' || page || '.json' AS file_name
    FROM (
        SELECT dataset, uploaded_at, unnest(generate_series(0, max(total) // 100)) AS page
        FROM landed
        WHERE dataset <> 'event_characters' AND total >= 0
        GROUP BY dataset, uploaded_at
    )
),
overflow_requests AS (
    SELECT
        uploaded_at,
        event_id,
        page,
        available,
        page * 100 AS page_offset,
        'char_events_' || event_id || '_' || page || '.json' AS file_name,
        collection_uri
    FROM (
        SELECT *, unnest(generate_series(0, available // 100)) AS page
        FROM listed_events
        WHERE available > 20
    )
)

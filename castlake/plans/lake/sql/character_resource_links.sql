WITH {{records}},
lists AS (
    SELECT
        uploaded_at,
        id,
        kind,
        json_extract(record -> kind, '$.items[*]') AS items,
        try_cast(regexp_extract(record -> kind -> 'available', '^-?\d+$') AS BIGINT) AS available
    FROM (
        SELECT *, unnest(['comics', 'series', 'stories', 'events']) AS kind
        FROM page_records
        WHERE dataset = 'characters'
    )
)
SELECT
    uploaded_at,
    id AS character_id,
    kind,
    position,
    regexp_extract(item ->> '$.resourceURI', kind || '/(\d*)', 1) AS resource_id,
    item ->> '$.name' AS resource_name,
    item ->> '$.type' AS resource_type,
    coalesce(available > len(items), false) AS truncated
FROM (SELECT *, generate_subscripts(items, 1)::INTEGER - 1 AS position, unnest(items) AS item FROM lists)

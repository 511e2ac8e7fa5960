{{pages}},
page_records AS MATERIALIZED (
    SELECT
        *,
        try_cast(regexp_extract(record -> '$.id', '^-?\d+$') AS BIGINT) AS id,
        record ->> '$.name' AS name,
        record ->> '$.description' AS description,
        try_cast(regexp_extract(record -> '$.comics.available', '^-?\d+$') AS BIGINT) AS comics_available,
        try_cast(regexp_extract(record -> '$.events.available', '^-?\d+$') AS BIGINT) AS events_available,
        try_cast(regexp_extract(record -> '$.stories.available', '^-?\d+$') AS BIGINT) AS stories_available,
        try_cast(regexp_extract(record -> '$.series.available', '^-?\d+$') AS BIGINT) AS series_available,
        try_cast(
            regexp_extract(record -> '$.characters.available', '^-?\d+$') AS BIGINT
        ) AS members_available,
        make_timestamp(epoch_us(try_strptime(
            regexp_extract(record ->> '$.modified', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}$'),
            '%Y-%m-%dT%H:%M:%S%z'
        ))) AS modified_at
    FROM (
        SELECT
            dataset,
            uploaded_at,
            file_name,
            in_listing,
            page,
            event_id,
            generate_subscripts(results, 1)::INTEGER - 1 AS position,
            unnest(results) AS record
        FROM landed
    )
),
inline_members AS (
    SELECT
        uploaded_at,
        file_name,
        id AS event_id,
        item ->> '$.name' AS character_name,
        regexp_extract(item ->> '$.resourceURI', 'characters/(\d*)', 1) AS character_id
    FROM (
        SELECT uploaded_at, file_name, id, unnest(json_extract(record, '$.characters.items[*]')) AS item
        FROM page_records
        WHERE dataset = 'events' AND id IS NOT NULL
    )
),
overflow_members AS (
    SELECT uploaded_at, file_name, event_id, name AS character_name, id::VARCHAR AS character_id
    FROM page_records
    WHERE event_id IS NOT NULL
),
listed_events AS (
    SELECT
        uploaded_at,
        id AS event_id,
        max(members_available) AS available,
        min(record ->> '$.characters.collectionURI') AS collection_uri
    FROM page_records
    WHERE dataset = 'events' AND id IS NOT NULL
    GROUP BY uploaded_at, id
)

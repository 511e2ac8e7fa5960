raw_pages AS (
    SELECT 'characters' AS dataset, *
    FROM character_pages
    UNION ALL
    SELECT 'events', *
    FROM event_pages
    UNION ALL
    SELECT 'event_characters', *
    FROM member_pages
),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM raw_pages
),
landed AS MATERIALIZED (
    SELECT
        dataset,
        uploaded_at,
        file_name,
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        strlen(body) AS size_bytes,
        doc IS NOT NULL AS readable,
        doc ->> '$.code' AS code,
        coalesce(try_cast((doc -> '$.code')::VARCHAR AS DOUBLE) = 200, false) AS succeeded,
        doc ->> '$.status' AS status,
        doc ->> '$.etag' AS etag,
        try_cast(regexp_extract(doc -> '$.data.offset', '^-?\d+$') AS BIGINT) AS stated_offset,
        try_cast(regexp_extract(doc -> '$.data.total', '^-?\d+$') AS BIGINT) AS total,
        try_cast(regexp_extract(doc -> '$.data.count', '^-?\d+$') AS BIGINT) AS stated_count,
        CASE
            WHEN json_type(doc, '$.data.results') = 'ARRAY' THEN json_extract(doc, '$.data.results[*]')
        END AS results,
        succeeded AND results IS NOT NULL AS usable,
        regexp_full_match(
            file_name, if(dataset = 'event_characters', 'char_events_\d+', dataset) || '_\d+\.json'
        ) AS in_listing,
        try_cast(regexp_extract(file_name, '(\d+)\.json$', 1) AS BIGINT) AS page,
        CASE
            WHEN dataset = 'event_characters' THEN try_cast(
                regexp_extract(file_name, '^char_events_(\d+)_.*\.json$', 1) AS BIGINT
            )
        END AS event_id
    FROM documents
)

WITH {{records}}
SELECT
    uploaded_at,
    file_name,
    position,
    id,
    name,
    modified_at,
    CASE json_type(record, '$.thumbnail')
        WHEN 'VARCHAR' THEN record ->> '$.thumbnail'
        ELSE (record ->> '$.thumbnail.path') || '.' || (record ->> '$.thumbnail.extension')
    END AS thumbnail_url,
    [
        json_extract_string(link, '$.url')
        FOR link IN json_extract(record, '$.urls[*]')
        IF json_extract_string(link, '$.type') = 'detail'
    ][1] AS detail_url
FROM page_records
WHERE dataset = 'characters'

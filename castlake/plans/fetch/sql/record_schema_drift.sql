WITH {{records}},
sizes AS (
    SELECT dataset, uploaded_at, count(*) AS all_records
    FROM page_records
    GROUP BY ALL
),
typed AS (
    SELECT
        dataset,
        uploaded_at,
        field,
        CASE
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string'
            ELSE kind
        END AS json_type,
        count(*) AS records
    FROM (
        SELECT
            dataset,
            uploaded_at,
            unnest(json_keys(record)) AS field,
            lower(unnest(json_type(record, '$.*'))) AS kind
        FROM page_records
        WHERE json_type(record) = 'OBJECT'
    )
    GROUP BY ALL
)
SELECT
    t.*,
    records / all_records AS share,
    EXISTS (FROM sizes s WHERE s.dataset = t.dataset AND s.uploaded_at < t.uploaded_at)
        AND NOT EXISTS (
            FROM typed e
            WHERE e.dataset = t.dataset
                AND e.field = t.field
                AND e.json_type = t.json_type
                AND e.uploaded_at < t.uploaded_at
        ) AS is_new
FROM typed t
JOIN sizes USING (dataset, uploaded_at)

WITH {{pages}},
steps AS (
    SELECT
        dataset,
        uploaded_at,
        lag(uploaded_at) OVER (PARTITION BY dataset ORDER BY uploaded_at) AS previous_at
    FROM (SELECT DISTINCT dataset, uploaded_at FROM landed)
    QUALIFY previous_at IS NOT NULL
),
newer AS (
    SELECT dataset, uploaded_at, file_name, etag, size_bytes
    FROM steps
    JOIN landed USING (dataset, uploaded_at)
),
older AS (
    SELECT s.dataset, s.uploaded_at, file_name, etag
    FROM steps s
    JOIN landed p ON p.dataset = s.dataset AND p.uploaded_at = s.previous_at
)
SELECT
    dataset,
    uploaded_at,
    count(*) FILTER (older.file_name IS NULL) AS added,
    count(*) FILTER (newer.file_name IS NULL) AS removed,
    count(*) FILTER (
        newer.file_name = older.file_name AND (newer.etag IS NULL OR older.etag IS NULL)
    ) AS untagged,
    count(*) FILTER (newer.etag = older.etag) AS unchanged,
    count(*) FILTER (newer.etag <> older.etag) AS changed,
    coalesce(sum(size_bytes) FILTER (newer.etag = older.etag), 0)::BIGINT AS unchanged_bytes
FROM newer
FULL JOIN older USING (dataset, uploaded_at, file_name)
GROUP BY ALL

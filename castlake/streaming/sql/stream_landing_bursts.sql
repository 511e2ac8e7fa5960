WITH {{pages}},
gaps AS (
    SELECT
        *,
        epoch_us(landed_at)
            - lag(epoch_us(landed_at)) OVER (PARTITION BY dataset, uploaded_at ORDER BY landed_at) AS gap
    FROM landed
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 300000000) OVER (PARTITION BY dataset, uploaded_at ORDER BY landed_at) AS burst
    FROM gaps
)
SELECT
    dataset,
    uploaded_at,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    count(*) AS pages,
    sum(size_bytes)::BIGINT AS body_bytes
FROM numbered
GROUP BY dataset, uploaded_at, burst

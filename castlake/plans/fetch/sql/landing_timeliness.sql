WITH {{pages}},
delays AS (
    SELECT
        dataset,
        uploaded_at,
        floor(epoch(landed_at))::BIGINT - uploaded_at AS delay,
        (
            SELECT min(later.uploaded_at)
            FROM raw_pages later
            WHERE later.uploaded_at > p.uploaded_at
        ) AS next_at
    FROM raw_pages p
)
SELECT
    dataset,
    uploaded_at,
    count(*) AS pages,
    quantile_disc(delay, 0.5) AS median_delay,
    max(delay) AS max_delay,
    count(*) FILTER (delay > 7200) AS late_pages,
    count(*) FILTER (uploaded_at + delay >= next_at) AS overrun_pages,
    max(delay) <= 7200 AS on_schedule
FROM delays
GROUP BY ALL

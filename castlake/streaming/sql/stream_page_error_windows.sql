WITH {{pages}}
SELECT
    dataset,
    time_bucket(INTERVAL 5 MINUTES, landed_at) - to_minutes(shift) AS window_start,
    count(*) AS pages,
    count(*) FILTER (NOT usable) AS failed_pages,
    CASE
        WHEN failed_pages > 0.5 * count(*) THEN 'critical'
        WHEN failed_pages > 0.1 * count(*) THEN 'warning'
        ELSE 'ok'
    END AS level
FROM (SELECT *, unnest([0, 5]) AS shift FROM landed)
GROUP BY dataset, window_start

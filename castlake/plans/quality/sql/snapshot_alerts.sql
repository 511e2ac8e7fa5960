WITH {{verdicts}},
{{entries}},
{{row_counts}},
measures (uploaded_at, subject, measure, affected, out_of, warning, critical) AS (
    SELECT uploaded_at, dataset, 'bad_pages', count(*) FILTER (verdict <> 'ok'), count(*), 2, 10
    FROM verdicts
    GROUP BY uploaded_at, dataset
    UNION ALL
    SELECT
        uploaded_at,
        dataset,
        'late_pages',
        count(*) FILTER (floor(epoch(landed_at)) - uploaded_at > 7200),
        count(*),
        0,
        10
    FROM raw_pages
    GROUP BY uploaded_at, dataset
    UNION ALL
    SELECT uploaded_at, dataset, 'missing_pages', count(*) FILTER (reason = 'missing'), count(*), 0, 10
    FROM (WITH {{outcomes}} SELECT * FROM outcomes)
    GROUP BY uploaded_at, dataset
    UNION ALL
    SELECT *, 'absent_dataset', 1, 1, 0, 0
    FROM (
        SELECT uploaded_at, unnest(['characters', 'events']) FROM raw_pages
        EXCEPT
        SELECT uploaded_at, dataset FROM raw_pages
    )
    UNION ALL
    SELECT uploaded_at, table_name, 'repeated_rows', repeated_rows, row_count, 1, 5
    FROM row_counts
    UNION ALL
    SELECT uploaded_at, table_name, 'unnamed_rows', unnamed_rows, row_count, 5, 20
    FROM row_counts
    UNION ALL
    SELECT uploaded_at, table_name, 'size_change', abs(row_count - previous_count), previous_count, 5, 20
    FROM row_counts
    UNION ALL
    SELECT
        uploaded_at,
        'silver_events',
        'rejected_dates',
        count(*) FILTER (event_days IS NULL OR event_days < 0),
        count(*),
        5,
        20
    FROM dated_events
    GROUP BY uploaded_at
)
SELECT
    uploaded_at,
    subject,
    measure,
    affected,
    out_of,
    if(affected > 0.01 * critical * out_of, 'critical', 'warning') AS level
FROM measures
WHERE affected > 0.01 * warning * out_of

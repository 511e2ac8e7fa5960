{{pages}},
verdicts AS (
    SELECT
        dataset,
        uploaded_at,
        file_name,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN NOT succeeded OR status IS DISTINCT FROM 'Ok' THEN 'bad_status'
            WHEN results IS NULL THEN 'no_results'
            WHEN stated_count IS DISTINCT FROM len(results) THEN 'count_mismatch'
            WHEN stated_offset IS DISTINCT FROM page * 100 THEN 'offset_mismatch'
            ELSE 'ok'
        END AS verdict,
        code,
        coalesce(len(results), 0) AS records
    FROM landed
    WHERE in_listing
)

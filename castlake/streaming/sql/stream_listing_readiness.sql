WITH {{pages}},
planned AS (
    SELECT
        *,
        max(total) FILTER (usable AND total >= 0) OVER (
            PARTITION BY dataset,
            uploaded_at,
            event_id
        ) // 100 + 1 AS planned_pages
    FROM landed
    WHERE in_listing
)
SELECT
    dataset,
    uploaded_at,
    event_id,
    planned_pages,
    count(DISTINCT page) FILTER (usable AND page < planned_pages) AS usable_pages,
    CASE
        WHEN usable_pages = planned_pages THEN max(landed_at) FILTER (usable AND page < planned_pages)
    END AS ready_at
FROM planned
GROUP BY dataset, uploaded_at, event_id, planned_pages

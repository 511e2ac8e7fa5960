WITH {{records}}
SELECT
    uploaded_at,
    event_id,
    CASE WHEN inline IS NULL THEN 'none' WHEN overflow IS NULL THEN 'inline' ELSE 'overflow' END AS source,
    if(inline IS NULL, 0, coalesce(overflow, inline)) AS member_count
FROM listed_events
LEFT JOIN (
    SELECT uploaded_at, event_id, count(*) AS inline
    FROM inline_members
    GROUP BY ALL
) USING (uploaded_at, event_id)
LEFT JOIN (
    SELECT uploaded_at, event_id, count(*) AS overflow
    FROM overflow_members
    GROUP BY ALL
) USING (uploaded_at, event_id)

WITH {{records}},
inline_sets AS (
    SELECT uploaded_at, event_id, list_distinct(list(nullif(character_id, ''))) AS inline
    FROM inline_members
    GROUP BY ALL
),
overflow_sets AS (
    SELECT uploaded_at, event_id, list_distinct(list(character_id)) AS overflow
    FROM overflow_members
    GROUP BY ALL
)
SELECT
    uploaded_at,
    event_id,
    available,
    coalesce(len(inline), 0) AS inline_ids,
    coalesce(len(overflow), 0) AS overflow_ids,
    CASE WHEN inline IS NULL THEN 'none' WHEN overflow IS NULL THEN 'inline' ELSE 'overflow' END AS source,
    if(source = 'overflow', inline_ids - len(list_intersect(inline, overflow)), 0) AS dropped_ids,
    available
        - CASE source WHEN 'none' THEN 0 WHEN 'inline' THEN inline_ids ELSE overflow_ids END AS shortfall
FROM listed_events
LEFT JOIN inline_sets USING (uploaded_at, event_id)
LEFT JOIN overflow_sets USING (uploaded_at, event_id)

WITH {{entries}},
years AS (
    SELECT uploaded_at, character_id, character_name, list_sort(list(DISTINCT event_year)) AS event_years
    FROM entry_years
    GROUP BY ALL
),
totals AS (
    SELECT
        uploaded_at,
        character_id,
        character_name,
        sum(event_days)::BIGINT AS total_event_days,
        list_sort(list(DISTINCT event_id)) AS event_ids
    FROM entries
    GROUP BY ALL
)
SELECT
    t.uploaded_at,
    t.character_id,
    t.character_name,
    coalesce(event_years, []) AS event_years,
    total_event_days,
    event_ids
FROM totals t
LEFT JOIN years y
    ON y.uploaded_at = t.uploaded_at
    AND y.character_id IS NOT DISTINCT FROM t.character_id
    AND y.character_name IS NOT DISTINCT FROM t.character_name

WITH {{entries}},
lists AS (
    SELECT
        uploaded_at,
        event_id AS id,
        list(
            {'character_name': character_name, 'character_id': character_id}
            ORDER BY character_name NULLS FIRST, character_id NULLS FIRST
        ) AS members
    FROM (SELECT DISTINCT uploaded_at, event_id, character_name, character_id FROM entries)
    GROUP BY ALL
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY uploaded_at, id) AS copies
    FROM silver_events
    QUALIFY row_number() OVER (
        PARTITION BY uploaded_at, id
        ORDER BY end_at DESC, start_at DESC, title DESC, description DESC
    ) = 1
)
SELECT uploaded_at, id, title, description, members AS characters, start_at, end_at, copies
FROM kept
LEFT JOIN lists USING (uploaded_at, id)

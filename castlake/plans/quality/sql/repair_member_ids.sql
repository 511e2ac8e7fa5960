WITH {{entries}},
bearers AS (
    SELECT
        uploaded_at,
        id,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM silver_characters
    WHERE folded <> ''
),
unidentified AS (
    SELECT
        uploaded_at,
        event_id,
        character_name,
        translate(
            trim(character_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS folded
    FROM entries
    WHERE coalesce(character_id, '') = '' AND character_name IS NOT NULL
)
SELECT
    uploaded_at,
    event_id,
    character_name,
    count(DISTINCT id) AS candidates,
    CASE WHEN count(DISTINCT id) = 1 THEN min(id)::VARCHAR END AS character_id
FROM unidentified
LEFT JOIN bearers USING (uploaded_at, folded)
GROUP BY ALL

WITH {{entries}},
known AS (
    SELECT uploaded_at, id::VARCHAR AS character_id
    FROM silver_characters
)
SELECT
    uploaded_at,
    character_id,
    CASE
        WHEN coalesce(character_id, '') = '' THEN 'no_id'
        WHEN character_id IN (SELECT character_id FROM known) THEN 'other_snapshot'
        ELSE 'never_listed'
    END AS reason,
    count(*) AS entries,
    count(DISTINCT event_id) AS events,
    min(character_name) AS member_name
FROM entries
ANTI JOIN known USING (uploaded_at, character_id)
GROUP BY uploaded_at, character_id

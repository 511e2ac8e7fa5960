WITH RECURSIVE {{entries}},
aliases AS MATERIALIZED (
    SELECT DISTINCT
        character_id,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT id::VARCHAR AS character_id, name
        FROM silver_characters
        UNION ALL
        SELECT character_id, character_name
        FROM entries
    )
    WHERE character_id <> '' AND folded NOT IN ('', 'unnamed bystander')
),
reach AS (
    SELECT character_id, character_id AS other
    FROM aliases
    UNION
    SELECT reach.character_id, b.character_id
    FROM reach
    JOIN aliases a ON a.character_id = other
    JOIN aliases b ON b.folded = a.folded
)
SELECT character_id, min(other) AS cluster, count(*) AS cluster_size
FROM reach
GROUP BY ALL
HAVING count(*) > 1

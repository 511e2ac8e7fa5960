WITH {{standing}},
places AS (
    SELECT *, row_number() OVER (PARTITION BY uploaded_at ORDER BY comics_available DESC, id) AS place
    FROM standing
    WHERE comics_available IS NOT NULL
)
SELECT
    coalesce(n.uploaded_at, o.next_at) AS uploaded_at,
    coalesce(n.id, o.id) AS id,
    n.place,
    o.place AS previous_place,
    CASE
        WHEN coalesce(o.place > 100, true) THEN 'entered'
        WHEN coalesce(n.place > 100, true) THEN 'left'
        WHEN n.place < o.place THEN 'up'
        WHEN n.place > o.place THEN 'down'
        ELSE 'same'
    END AS move
FROM (FROM places WHERE previous_at IS NOT NULL) n
FULL JOIN (FROM places WHERE next_at IS NOT NULL) o ON o.id = n.id AND o.next_at = n.uploaded_at
WHERE n.place <= 100 OR o.place <= 100

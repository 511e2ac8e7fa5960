WITH {{current}},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS size
    FROM casts
    QUALIFY size >= 5
)
SELECT
    a.event_id AS event_a,
    b.event_id AS event_b,
    count(*) AS shared_members,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a
JOIN sized b ON b.character_id = a.character_id AND b.event_id > a.event_id
GROUP BY a.event_id, b.event_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

WITH {{current}},
regulars AS (
    SELECT *
    FROM casts
    JOIN event_counts USING (character_id)
    WHERE events >= 5
)
SELECT
    a.character_id AS character_a,
    b.character_id AS character_b,
    c.character_id AS character_c,
    count(*) AS shared_events,
    count(*) / min(least(a.events, b.events, c.events)) AS cohesion
FROM regulars a
JOIN regulars b ON b.event_id = a.event_id AND b.character_id > a.character_id
JOIN regulars c ON c.event_id = b.event_id AND c.character_id > b.character_id
GROUP BY ALL
HAVING count(*) >= 5

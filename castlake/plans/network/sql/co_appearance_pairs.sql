WITH {{current}},
pairs AS (
    SELECT a.character_id AS character_a, b.character_id AS character_b, count(*) AS shared_events
    FROM casts a
    JOIN casts b ON b.event_id = a.event_id AND b.character_id > a.character_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT pairs.*, shared_events / (a.events + b.events - shared_events) AS jaccard
FROM pairs
JOIN event_counts a ON a.character_id = character_a
JOIN event_counts b ON b.character_id = character_b

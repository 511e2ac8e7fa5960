WITH {{current}},
leaders AS (
    SELECT id AS leader_id
    FROM silver_characters
    WHERE uploaded_at = (SELECT max(uploaded_at) FROM silver_characters) AND comics_available IS NOT NULL
    GROUP BY id
    ORDER BY max(comics_available) DESC, id
    LIMIT 10
),
partners AS (
    SELECT leader_id, b.character_id AS partner_id, count(*) AS shared_events
    FROM leaders
    JOIN casts a ON a.character_id = leader_id::VARCHAR
    JOIN casts b ON b.event_id = a.event_id AND b.character_id <> a.character_id
    GROUP BY ALL
)
SELECT
    leader_id,
    (row_number() OVER (PARTITION BY leader_id ORDER BY shared_events DESC, partner_id))::INTEGER AS place,
    partner_id,
    shared_events,
    shared_events / events AS partner_share
FROM partners
JOIN event_counts ON character_id = partner_id
QUALIFY place <= 10

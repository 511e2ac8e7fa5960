{{entries}},
leaders AS (
    SELECT *, id::VARCHAR AS character_id
    FROM silver_characters
    QUALIFY row_number() OVER (
        PARTITION BY uploaded_at
        ORDER BY
            comics_available DESC,
            id,
            events_available DESC,
            stories_available DESC,
            series_available DESC
    ) <= 10
),
q1 AS (
    SELECT
        uploaded_at,
        days.character_name,
        days.character_id,
        comics_available,
        events_available,
        stories_available,
        series_available,
        total_event_days
    FROM leaders
    LEFT JOIN (
        SELECT uploaded_at, character_id, character_name, sum(event_days)::BIGINT AS total_event_days
        FROM entries
        GROUP BY ALL
    ) days USING (uploaded_at, character_id)
),
q2 AS (
    SELECT uploaded_at, event_year, count(DISTINCT character_id) AS distinct_characters
    FROM entry_years
    GROUP BY ALL
),
q3 AS (
    SELECT uploaded_at, character_name, event_year, count(DISTINCT event_id) AS distinct_events
    FROM entry_years
    SEMI JOIN leaders USING (uploaded_at, character_id)
    GROUP BY ALL
)

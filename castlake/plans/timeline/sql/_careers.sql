{{current}},
careers AS (
    SELECT *, min(event_year) OVER (PARTITION BY character_id) AS debut_year
    FROM (SELECT DISTINCT character_id, event_year FROM casts JOIN running_years USING (event_id))
)

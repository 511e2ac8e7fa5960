WITH {{silver}}
SELECT uploaded_at, id AS event_id, unnest(characters, recursive := true)
FROM (SELECT DISTINCT uploaded_at, id, characters FROM silver_events)

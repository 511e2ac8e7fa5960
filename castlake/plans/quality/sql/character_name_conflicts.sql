WITH {{entries}}
SELECT
    uploaded_at,
    character_id,
    character_name,
    count(*) AS entries,
    count(*) OVER (PARTITION BY uploaded_at, character_id) AS names_of_id,
    count(*) OVER (PARTITION BY uploaded_at, character_name) AS ids_of_name,
    row_number() OVER (
        PARTITION BY uploaded_at,
        character_id
        ORDER BY count(*) DESC, character_name
    ) = 1 AS main_name
FROM entries
WHERE character_id <> '' AND character_name IS NOT NULL
GROUP BY uploaded_at, character_id, character_name
QUALIFY names_of_id > 1 OR ids_of_name > 1

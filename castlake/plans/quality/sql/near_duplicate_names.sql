WITH names AS (
    SELECT name, min(id) AS id
    FROM silver_characters
    WHERE name <> ''
    GROUP BY ALL
),
deletions AS (
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM deletions a
    JOIN deletions b USING (place, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest)
    FROM deletions
)
SELECT name_a, name_b, a.id AS id_a, b.id AS id_b
FROM pairs
JOIN names a ON a.name = name_a
JOIN names b ON b.name = name_b

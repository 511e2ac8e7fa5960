WITH {{silver}}
SELECT *
FROM silver_characters

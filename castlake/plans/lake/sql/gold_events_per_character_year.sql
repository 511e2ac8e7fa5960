WITH {{gold}}
SELECT *
FROM q3

WITH {{gold}}
SELECT *
FROM q1

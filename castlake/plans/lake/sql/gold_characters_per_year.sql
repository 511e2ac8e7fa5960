WITH {{gold}}
SELECT *
FROM q2

WITH {{outcomes}}
SELECT *
FROM outcomes
WHERE reason IS NOT NULL

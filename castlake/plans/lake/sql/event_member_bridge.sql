WITH {{entries}}
SELECT *
FROM entries

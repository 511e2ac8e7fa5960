WITH {{silver}},
{{gold}}
SELECT *
FROM q3

WITH {{verdicts}}
SELECT *
FROM verdicts

WITH {{silver}}
SELECT *
FROM silver_events

WITH {{requests}}
SELECT *
FROM overflow_requests

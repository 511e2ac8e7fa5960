WITH {{requests}}
SELECT *
FROM listing_requests

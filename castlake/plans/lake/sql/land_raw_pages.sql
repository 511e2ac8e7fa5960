WITH {{pages}}
SELECT dataset, uploaded_at, file_name, strlen(body) AS size_bytes, sha256(body) AS sha256
FROM raw_pages
WHERE regexp_full_match(file_name, '[A-Za-z0-9_]+\.json')

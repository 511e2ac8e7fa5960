WITH {{records}}
SELECT
    dataset,
    uploaded_at,
    event_id,
    count(landed_at) AS pages,
    max(total) AS expected_records,
    coalesce(sum(stated_count), 0)::BIGINT AS reported_records,
    count(position) AS records,
    count(DISTINCT id) AS distinct_ids,
    coalesce(count(DISTINCT id) = max(total), false) AS complete
FROM (FROM landed UNION ALL BY NAME FROM page_records)
WHERE in_listing
GROUP BY ALL

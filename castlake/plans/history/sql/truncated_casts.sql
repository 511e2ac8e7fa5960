WITH repeats AS (
    SELECT uploaded_at, event_id, member, count(*) AS times
    FROM (SELECT uploaded_at, id AS event_id, unnest(characters) AS member FROM silver_events)
    GROUP BY ALL
),
sizes AS (
    SELECT uploaded_at, event_id, (sum(times) // min(times))::BIGINT AS members
    FROM repeats
    GROUP BY ALL
),
compared AS (
    SELECT
        cut.uploaded_at,
        event_id,
        max(other.members) AS full_members,
        first(other.uploaded_at ORDER BY other.members DESC, other.uploaded_at DESC) AS full_at,
        arg_max(other.members, other.uploaded_at) FILTER (other.uploaded_at < cut.uploaded_at) AS earlier,
        arg_min(other.members, other.uploaded_at) FILTER (other.uploaded_at > cut.uploaded_at) AS later
    FROM sizes cut
    JOIN sizes other USING (event_id)
    WHERE cut.members = 20 AND other.members <> 20
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earlier, later),
    CASE WHEN earlier > 20 AND later > 20 THEN 'dip' WHEN earlier > 22 THEN 'drop' WHEN later > 22 THEN 'jump' END
        AS evidence
FROM compared
WHERE evidence IS NOT NULL

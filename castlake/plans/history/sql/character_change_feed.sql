WITH {{standing}}
SELECT
    coalesce(n.uploaded_at, o.next_at) AS uploaded_at,
    coalesce(n.id, o.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE
        WHEN change = 'update' THEN concat_ws(
            ',',
            CASE WHEN n.comics_available IS DISTINCT FROM o.comics_available THEN 'comics_available' END,
            CASE WHEN n.events_available IS DISTINCT FROM o.events_available THEN 'events_available' END,
            CASE WHEN n.stories_available IS DISTINCT FROM o.stories_available THEN 'stories_available' END,
            CASE WHEN n.series_available IS DISTINCT FROM o.series_available THEN 'series_available' END,
            CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
            CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END
        )
    END AS changed_columns,
    o.comics_available AS old_comics,
    n.comics_available AS new_comics
FROM (FROM standing WHERE previous_at IS NOT NULL) n
FULL JOIN (FROM standing WHERE next_at IS NOT NULL) o ON o.id = n.id AND o.next_at = n.uploaded_at
WHERE changed_columns IS DISTINCT FROM ''

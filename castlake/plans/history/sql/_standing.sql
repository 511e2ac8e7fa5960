steps AS (
    SELECT
        uploaded_at,
        row_number() OVER in_order AS ordinal,
        lag(uploaded_at) OVER in_order AS previous_at,
        lead(uploaded_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT uploaded_at FROM silver_characters)
    WINDOW in_order AS (ORDER BY uploaded_at)
),
standing AS (
    SELECT *
    FROM silver_characters
    JOIN steps USING (uploaded_at)
    QUALIFY row_number() OVER (
        PARTITION BY uploaded_at,
        id
        ORDER BY
            comics_available DESC,
            events_available DESC,
            stories_available DESC,
            series_available DESC,
            name DESC,
            description DESC
    ) = 1
)

WITH {{row_counts}}
SELECT
    *,
    row_count > 0
        AND repeated_rows <= 0.01 * row_count
        AND unnamed_rows <= 0.05 * row_count
        AND coalesce(abs(row_count - previous_count) <= 0.05 * previous_count, true) AS passed
FROM row_counts

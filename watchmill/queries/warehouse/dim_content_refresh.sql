WITH offered AS (
    SELECT 1 AS loaded_in_run, * FROM content_lines
    WHERE line_no IN (SELECT line_no FROM early_lines WHERE source = 'content')
    UNION ALL
    SELECT 2, * FROM content_lines WHERE is_kept
)
SELECT
    content_id, genre, language, release_date,
    round(coalesce(usable, median(usable) OVER (PARTITION BY loaded_in_run)), 2)::DOUBLE
        AS duration_min,
    'content_raw.csv' AS source_file,
    loaded_in_run
FROM offered
QUALIFY loaded_in_run = min(loaded_in_run) OVER (PARTITION BY content_id)

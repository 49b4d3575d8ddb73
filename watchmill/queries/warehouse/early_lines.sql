-- The lines that cleaning keeps when it sees only the deliveries from before the first run.
WITH seen AS (
    SELECT * FROM judged_lines
    WHERE landed_on < DATE '2025-06-01' AND business_key IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source, business_key)
)
SELECT source, line_no, business_key, cell
FROM seen
WHERE NOT bad_time
    AND (source IN ('users', 'content')
         OR cell['user_id'].given IN (SELECT business_key FROM seen WHERE source = 'users'))
    AND (source NOT IN ('views', 'ads')
         OR cell['content_id'].given IN (SELECT business_key FROM seen WHERE source = 'content'))

-- Every line that names a title, with its own duration where that is usable.
SELECT
    business_key AS content_id,
    coalesce(cell['genre'].core, 'Unknown') AS genre,
    coalesce(cell['language'].core, 'Unknown') AS language,
    cell['release_date'].as_date AS release_date,
    CASE WHEN cell['duration'].as_number >= 0
         THEN try_cast(cell['duration'].core AS DECIMAL(28, 12)) END AS usable,
    line_no,
    landed_on,
    is_kept
FROM judged_lines
WHERE source = 'content' AND business_key IS NOT NULL

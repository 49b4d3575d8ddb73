SELECT
    content_id, genre, language, release_date,
    round(coalesce(usable, median(usable) OVER ()), 2)::DOUBLE AS duration_min,
    usable IS NULL AS duration_imputed
FROM content_lines
WHERE is_kept

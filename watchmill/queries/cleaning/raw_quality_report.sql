WITH events AS (
    SELECT
        *,
        cell['watch_seconds'].as_number IS NULL AS unreadable,
        cell['watch_seconds'].as_number NOT BETWEEN 0 AND 21600 AS impossible
    FROM view_lines
    UNION ALL BY NAME
    SELECT
        *,
        shown IS NULL OR clicked IS NULL AS unreadable,
        clicked = 1 AND shown IS DISTINCT FROM 1 AS impossible
    FROM ad_lines
)
SELECT
    source AS table_name,
    landed_on,
    count(*) AS line_count,
    count(*) FILTER (business_key IS NULL) AS missing_keys,
    count(*) FILTER (business_key IS NOT NULL AND NOT leads_key) AS repeated_keys,
    count(*) FILTER (unknown_user) AS unknown_users,
    count(*) FILTER (unknown_content) AS unknown_titles,
    count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (unreadable) AS null_values,
    count(*) FILTER (impossible) AS rule_violations
FROM events
GROUP BY ALL

-- Every view line with its values cleaned, kept or not.
SELECT
    business_key AS event_id,
    cell['user_id'].given AS user_id,
    cell['content_id'].given AS content_id,
    coalesce(lower(cell['event_type'].core), 'unknown') AS event_type,
    CASE WHEN cell['watch_seconds'].as_number BETWEEN 0 AND 21600
         THEN round(try_cast(cell['watch_seconds'].core AS DECIMAL(28, 12)), 2)::DECIMAL(10, 2) END
        AS watch_seconds,
    cell['event_timestamp'].as_time AS event_timestamp,
    *
FROM judged_lines
WHERE source = 'views'

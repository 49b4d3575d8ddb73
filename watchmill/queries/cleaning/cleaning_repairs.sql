WITH needs AS (
    SELECT source, has_parents, MAP {
        'region_missing': coalesce(cell['region'].core, 'Unknown') = 'Unknown',
        'device_missing': cell['device'].given IS NULL,
        'subscription_type_missing': cell['subscription_type'].given IS NULL
    } AS repairs
    FROM judged_lines WHERE source = 'users'
    UNION ALL
    SELECT source, has_parents, MAP {
        'duration_negative': cell['duration'].as_number < 0,
        'duration_imputed': (cell['duration'].as_number >= 0) IS NOT TRUE,
        'release_date_null': cell['release_date'].as_date IS NULL
    }
    FROM judged_lines WHERE source = 'content'
    UNION ALL
    SELECT source, has_parents, MAP {
        'event_type_missing': cell['event_type'].given IS NULL,
        'watch_negative': cell['watch_seconds'].as_number < 0,
        'watch_too_large': cell['watch_seconds'].as_number > 21600,
        'watch_null': watch_seconds IS NULL
    }
    FROM view_lines
    UNION ALL
    SELECT source, has_parents, MAP {
        'impression_invalid': cell['impression'].given IS NOT NULL AND shown IS NULL,
        'click_invalid': cell['click'].given IS NOT NULL AND clicked IS NULL,
        'click_without_impression': clicked = 1 AND shown IS DISTINCT FROM 1,
        'campaign_id_missing': cell['campaign_id'].given IS NULL AND NOT bad_time
    }
    FROM ad_lines
    UNION ALL
    SELECT source, has_parents, MAP {
        'plan_missing': cell['plan'].given IS NULL,
        'status_unmapped': status IS DISTINCT FROM lower(cell['status'].core),
        'start_date_null': start_date IS NULL
    }
    FROM subscription_lines
)
SELECT source AS table_name, key AS repair, count(*) FILTER (has_parents AND value) AS row_count
FROM (SELECT source, has_parents, unnest(map_entries(repairs), recursive := true) FROM needs)
GROUP BY ALL

SELECT
    source || '_raw' AS table_name,
    field AS column_name,
    count(*) AS row_count,
    count(*) - count(given) AS missing_count,
    count(as_number) AS number_count,
    count(as_date) AS date_count,
    count(as_time) AS time_count,
    count(*) FILTER (core != given) AS padded_count,
    coalesce(sum(length(given)), 0)::BIGINT AS char_count
FROM raw_cells
GROUP BY ALL

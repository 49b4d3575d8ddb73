SELECT
    table_name,
    count(*) AS row_count,
    min(business_key) AS min_key,
    max(business_key) AS max_key,
    0::BIGINT AS broken_references
FROM offered_keys
WHERE run_no = 2
GROUP BY ALL

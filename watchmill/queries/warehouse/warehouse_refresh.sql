WITH arrivals AS (
    SELECT table_name, business_key, min(run_no) AS first_run FROM offered_keys GROUP BY ALL
)
SELECT
    run_no,
    table_name,
    count(*) FILTER (first_run = run_no) AS inserted_rows,
    count(*) FILTER (first_run <= run_no) AS total_rows
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM arrivals)
GROUP BY ALL

SELECT
    log_id, dag_id, task_id, status, message, logged_at,
    count(*) FILTER (status = 'failed' AND logged_at > TIMESTAMP '2025-06-30') OVER ()
        AS failed_last_24h
FROM run_log
ORDER BY log_id DESC
LIMIT 10

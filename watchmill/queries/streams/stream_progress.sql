SELECT
    count(*) OVER so_far AS messages_seen,
    msg_no AS last_msg_no,
    count(*) FILTER (reason IS NULL) OVER so_far AS processed,
    count(reason) OVER so_far AS dead_lettered
FROM judged_messages
WINDOW so_far AS (ORDER BY msg_no)
QUALIFY messages_seen % 25 = 0 OR messages_seen = count(*) OVER ()

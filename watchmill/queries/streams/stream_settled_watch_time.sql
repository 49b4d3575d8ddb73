WITH events AS (
    SELECT
        event_timestamp::DATE AS full_date, genre, watch_seconds,
        received_at >= full_date + 4 AS is_late,
        (SELECT max(received_at) FROM stream_messages) >= full_date + 4 AS is_settled
    FROM stream_view_facts JOIN stream_messages USING (msg_no) JOIN clean_content USING (content_id)
)
SELECT
    full_date, genre,
    count(*) FILTER (NOT is_late) AS view_count,
    coalesce(sum(watch_seconds) FILTER (NOT is_late), 0)::DECIMAL(20, 2) AS total_watch_seconds,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(watch_seconds) FILTER (is_late), 0)::DECIMAL(20, 2) AS late_watch_seconds,
    is_settled
FROM events
GROUP BY ALL

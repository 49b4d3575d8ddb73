WITH new_days AS (
    SELECT event_timestamp::DATE AS day FROM judged_messages WHERE reason IS NULL
    EXCEPT SELECT full_date FROM fact_days
)
SELECT *, false AS from_stream FROM dim_date
UNION ALL
SELECT
    strftime(day, '%Y%m%d')::INT, day, year(day)::INT, quarter(day)::INT, month(day)::INT,
    monthname(day), day(day)::INT, (isodow(day) - 1)::INT, dayname(day), isodow(day) > 5, true
FROM new_days

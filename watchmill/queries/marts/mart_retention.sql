WITH days AS (
    SELECT full_date, list(DISTINCT user_id) AS users FROM described_views GROUP BY ALL
),
counted AS (
    SELECT
        today.full_date,
        len(today.users) AS active_users,
        coalesce(len(list_intersect(today.users, yesterday.users)), 0) AS retained_from_prev_day,
        lag(len(today.users)) OVER (ORDER BY today.full_date) AS base
    FROM days AS today LEFT JOIN days AS yesterday ON yesterday.full_date = today.full_date - 1
)
SELECT
    * EXCLUDE (base),
    ((20000 * retained_from_prev_day + base) // (2 * base)) / 10000 AS day_over_day_retention_rate
FROM counted

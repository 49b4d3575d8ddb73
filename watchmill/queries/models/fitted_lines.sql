-- For every day, the line through the days up to it, and the deviation of that line's residuals.
WITH lines AS (
    SELECT
        full_date AS origin_date,
        day_no,
        list({x: day_no, y: watch_seconds::DOUBLE}) OVER so_far AS points,
        CASE WHEN day_no > 0 THEN regr_slope(watch_seconds, day_no) OVER so_far ELSE 0 END AS slope
    FROM daily_watch_time
    WINDOW so_far AS (ORDER BY full_date)
),
levelled AS (SELECT *, [point.y - slope * point.x FOR point IN points] AS levels FROM lines)
SELECT
    origin_date,
    len(points) AS days,
    horizon,
    origin_date + horizon AS forecast_date,
    list_avg(levels) + slope * (day_no + horizon) AS predicted,
    list_stddev_pop(levels) AS band
FROM (SELECT *, unnest(range(1, 8))::INT AS horizon FROM levelled)

SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    day(full_date)::INT AS day,
    (isodow(full_date) - 1)::INT AS day_of_week,
    dayname(full_date) AS day_name,
    isodow(full_date) > 5 AS is_weekend
FROM fact_days

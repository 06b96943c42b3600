SELECT
    strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month_number, monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month, dayofmonth(day)::INT AS day_of_month,
    isodow(day)::INT AS day_of_week_number, dayname(day) AS day_name,
    day_name IN ('Saturday', 'Sunday') AS is_weekend, if(is_weekend, 'Weekend', 'Weekday') AS day_type,
    ['Summer', 'Autumn', 'Winter', 'Spring'][quarter(day + INTERVAL 1 MONTH)] AS season,
    day < DATE '2025-01-01' AS is_analysis_period
FROM calendar

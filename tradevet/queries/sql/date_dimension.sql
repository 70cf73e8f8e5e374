SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
    year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month, monthname(full_date) AS month_name,
    week(full_date)::INTEGER AS week, dayname(full_date) AS day_of_week,
    isodow(full_date) <= 5 AS is_business_day
FROM (SELECT DISTINCT unnest([trade_date, value_date, maturity_date]) AS full_date FROM (${trades}))
WHERE full_date IS NOT NULL

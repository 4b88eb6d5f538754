-- uses: date_range
SELECT full_date, strftime(full_date, '%Y%m%d')::INT AS date_id, year(full_date)::INT AS year,
       'Q' || quarter(full_date) AS quarter, month(full_date)::INT AS month,
       monthname(full_date) AS month_name, weekofyear(full_date)::INT AS week,
       day(full_date)::INT AS day, dayname(full_date) AS day_name
FROM date_range

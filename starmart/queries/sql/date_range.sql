-- uses: year_bounds
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date
FROM year_bounds

-- uses: cleaned
SELECT column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS std_dev, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM (
    SELECT unnest(['amt', 'city_pop', 'home_lat', 'home_long', 'merch_lat', 'merch_long'])
) AS measures(column_name)
LEFT JOIN (
    SELECT * FROM (
        UNPIVOT (
            SELECT amt, city_pop::DOUBLE AS city_pop, home_lat, home_long, merch_lat, merch_long
            FROM cleaned
        ) ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    WHERE isfinite(value)
) USING (column_name)
GROUP BY column_name

WITH days AS (
    SELECT * REPLACE (full_date::DATE AS full_date)
    FROM export_date
    WHERE length(full_date) = 10 AND full_date = try_cast(full_date AS DATE)::VARCHAR
),
faults AS (
    SELECT DISTINCT full_date, 'wrong' AS problem, concat_ws(',',
        CASE WHEN date_id IS DISTINCT FROM strftime(full_date, '%Y%m%d')::INT THEN 'date_id' END,
        CASE WHEN day IS DISTINCT FROM day(full_date) THEN 'day' END,
        CASE WHEN day_name IS DISTINCT FROM dayname(full_date) THEN 'day_name' END,
        CASE WHEN month IS DISTINCT FROM month(full_date) THEN 'month' END,
        CASE WHEN month_name IS DISTINCT FROM monthname(full_date) THEN 'month_name' END,
        CASE WHEN quarter IS DISTINCT FROM 'Q' || quarter(full_date) THEN 'quarter' END,
        CASE WHEN week IS DISTINCT FROM weekofyear(full_date) THEN 'week' END,
        CASE WHEN year IS DISTINCT FROM year(full_date) THEN 'year' END) AS wrong_columns
    FROM days
    WHERE wrong_columns <> ''
    UNION ALL
    SELECT full_date, 'absent', NULL
    FROM (
        SELECT unnest(generate_series(make_date(year(min(full_date)), 1, 1),
                                      make_date(year(max(full_date)), 12, 31),
                                      INTERVAL 1 DAY))::DATE AS full_date
        FROM days
        UNION
        SELECT try_strptime(lpad(date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS named
        FROM export_transactions
        WHERE date_id BETWEEN 10101 AND 99991231 AND named IS NOT NULL
    )
    ANTI JOIN days USING (full_date)
)
SELECT *, (SELECT count(*) FROM export_transactions
           WHERE date_id = strftime(full_date, '%Y%m%d')::INT) AS transactions
FROM faults

WITH years AS (
    SELECT year(full_date) AS year FROM wh_date
    UNION SELECT year(trans_date_trans_time) FROM txn_feed
),
days AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT *, false AS is_new FROM wh_date
UNION ALL
SELECT strftime(d, '%Y%m%d')::BIGINT AS new_id, d, year(d)::SMALLINT, 'Q' || quarter(d),
       month(d)::SMALLINT, monthname(d), weekofyear(d)::SMALLINT, day(d)::SMALLINT, dayname(d), true
FROM days
WHERE new_id NOT IN (SELECT date_id FROM wh_date)

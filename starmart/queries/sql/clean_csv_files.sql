-- uses: csv_records
SELECT line_id, cells['trans_date_trans_time']::TIMESTAMP AS trans_date_trans_time,
       cells['cc_num']::BIGINT AS cc_num, cells['merchant'] AS merchant,
       cells['category'] AS category, cells['amt']::DOUBLE AS amt, cells['first'] AS "first",
       cells['last'] AS "last", cells['gender'] AS gender, cells['street'] AS street,
       cells['city'] AS city, cells['state'] AS state, cells['zip']::BIGINT AS zip,
       cells['home_lat']::DOUBLE AS home_lat, cells['home_long']::DOUBLE AS home_long,
       cells['city_pop']::BIGINT AS city_pop, cells['job'] AS job, cells['dob']::DATE AS dob,
       cells['trans_num'] AS trans_num, cells['unix_time']::BIGINT AS unix_time,
       cells['merch_lat']::DOUBLE AS merch_lat, cells['merch_long']::DOUBLE AS merch_long,
       cells['is_fraud']::BIGINT AS is_fraud
FROM csv_records
WHERE reason IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY cells['trans_num'])

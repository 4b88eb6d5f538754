-- Each exported row with its key, its identity and, per rule, whether each column breaks it.
SELECT 'date' AS table_name, date_id::VARCHAR AS row_key, to_json(d)::VARCHAR AS content,
       MAP {'full_date': full_date IS NULL, 'year': year IS NULL, 'quarter': quarter IS NULL,
            'month': month IS NULL, 'month_name': month_name IS NULL, 'week': week IS NULL,
            'day': day IS NULL, 'day_name': day_name IS NULL} AS not_null,
       MAP {'quarter': length(rtrim(quarter, ' ')) > 2,
            'month_name': length(rtrim(month_name, ' ')) > 12,
            'day_name': length(rtrim(day_name, ' ')) > 9} AS too_long,
       MAP {'date_id': date_id NOT BETWEEN -2147483648 AND 2147483647,
            'full_date': full_date IS DISTINCT FROM try_cast(full_date AS DATE)::VARCHAR
                         OR length(full_date) <> 10,
            'year': year NOT BETWEEN -32768 AND 32767, 'month': month NOT BETWEEN -32768 AND 32767,
            'week': week NOT BETWEEN -32768 AND 32767, 'day': day NOT BETWEEN -32768 AND 32767
           } AS type_domain,
       NULL::BIGINT AS customer_ref, NULL::BIGINT AS merchant_ref, NULL::BIGINT AS date_ref
FROM export_date d
UNION ALL
SELECT 'customer', customer_id::VARCHAR, to_json(c)::VARCHAR,
       MAP {'cc_num': cc_num IS NULL, 'first_name': "first" IS NULL, 'last_name': "last" IS NULL,
            'dob': dob IS NULL},
       MAP {'first_name': length(rtrim("first", ' ')) > 50,
            'last_name': length(rtrim("last", ' ')) > 50, 'gender': length(rtrim(gender, ' ')) > 1,
            'job': length(rtrim(job, ' ')) > 100, 'street': length(rtrim(street, ' ')) > 100,
            'city': length(rtrim(city, ' ')) > 100, 'state': length(rtrim(state, ' ')) > 2},
       MAP {'customer_id': customer_id NOT BETWEEN -2147483648 AND 2147483647, 'cc_num': false,
            'dob': dob IS DISTINCT FROM try_cast(dob AS DATE)::VARCHAR OR length(dob) <> 10,
            'zip': zip NOT BETWEEN -2147483648 AND 2147483647},
       NULL, NULL, NULL
FROM export_customer c
UNION ALL
SELECT 'merchant', merchant_id::VARCHAR, to_json(m)::VARCHAR,
       MAP {'merchant_name': merchant_name IS NULL, 'category': category IS NULL},
       MAP {'merchant_name': length(rtrim(merchant_name, ' ')) > 100,
            'category': length(rtrim(category, ' ')) > 50},
       MAP {'merchant_id': merchant_id NOT BETWEEN -2147483648 AND 2147483647},
       NULL, NULL, NULL
FROM export_merchant m
UNION ALL
SELECT 'transactions', trans_num, to_json(t)::VARCHAR,
       MAP {'transaction_time': trans_time IS NULL, 'amt': amt IS NULL,
            'is_fraud': is_fraud IS NULL},
       MAP {'transaction_id': length(rtrim(trans_num, ' ')) > 32},
       MAP {'customer_id': customer_id NOT BETWEEN -2147483648 AND 2147483647,
            'merchant_id': merchant_id NOT BETWEEN -2147483648 AND 2147483647,
            'date_id': date_id NOT BETWEEN -2147483648 AND 2147483647,
            'transaction_time': NOT regexp_full_match(trans_time, '([01]\d|2[0-3])(:[0-5]\d){2}'),
            'amt': abs(amt) >= 1e18, 'is_fraud': is_fraud NOT IN (0, 1),
            'merch_lat': abs(merch_lat) >= 999.9999995::DOUBLE,
            'merch_long': abs(merch_long) >= 999.9999995::DOUBLE},
       customer_id, merchant_id, date_id
FROM (
    SELECT * REPLACE (if(isnan(amt), NULL, amt) + 0 AS amt,
                      if(isnan(merch_lat), NULL, merch_lat) + 0 AS merch_lat,
                      if(isnan(merch_long), NULL, merch_long) + 0 AS merch_long)
    FROM export_transactions
) t

-- Both builds side by side, each row as a list of what its columns mean and a list of its ids.
-- uses: raw
WITH kept AS (
    SELECT *, trans_date_trans_time AS moment
    FROM raw JOIN (VALUES ('old'), ('new')) builds(build) ON build = 'new' OR source = 'txn_train'
    QUALIFY position = min(position) OVER (PARTITION BY build, trans_num)
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY build ORDER BY card_seen) AS customer_id,
              dense_rank() OVER (PARTITION BY build ORDER BY merchant_seen) AS merchant_id
    FROM (
        SELECT *, min(position) OVER (PARTITION BY build, cc_num) AS card_seen,
                  min(position) OVER (PARTITION BY build, merchant, category) AS merchant_seen,
                  [CASE WHEN x = 0 THEN '0' WHEN NOT isnan(x) THEN x::VARCHAR END
                   FOR x IN [amt, merch_lat, merch_long]] AS numbers
        FROM kept
    )
),
described AS (
    SELECT build, 'transactions' AS table_name, trans_num AS row_key, NULL::VARCHAR AS category,
           ['amt', 'customer_id', 'date_id', 'is_fraud', 'merch_lat', 'merch_long', 'merchant_id',
            'trans_time'] AS names,
           [numbers[1], cc_num::VARCHAR, moment::DATE::VARCHAR, is_fraud::VARCHAR, numbers[2],
            numbers[3], to_json([merchant, category])::VARCHAR, strftime(moment, '%H:%M:%S')] AS meaning,
           [customer_id, merchant_id] AS ids
    FROM numbered
    UNION ALL
    SELECT build, 'customer', cc_num::VARCHAR, NULL,
           ['city', 'dob', 'first', 'gender', 'job', 'last', 'state', 'street', 'zip'],
           [city, dob::VARCHAR, "first", gender, job, "last", state, street, zip::VARCHAR], [customer_id]
    FROM numbered WHERE position = card_seen
    UNION ALL
    SELECT build, 'merchant', merchant, category, [], [], [merchant_id]
    FROM numbered WHERE position = merchant_seen
    UNION ALL
    SELECT build, 'date', strftime(unnest(generate_series(
               make_date(year(min(moment)), 1, 1), make_date(year(max(moment)), 12, 31),
               INTERVAL 1 DAY)), '%Y%m%d')::INT::VARCHAR, NULL, [], [], []
    FROM kept GROUP BY build
),
paired AS (
    SELECT table_name, row_key, category, list(build ORDER BY build) AS builds,
           any_value(names) AS all_names, list(meaning) AS meanings, count(DISTINCT ids) AS numberings
    FROM described GROUP BY ALL
)
SELECT table_name, row_key, category,
       CASE WHEN builds = ['new'] THEN 'added' WHEN builds = ['old'] THEN 'removed'
            WHEN differing <> [] THEN 'changed' WHEN numberings > 1 THEN 'renumbered' END AS change_type,
       if(change_type = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM (
    SELECT *, list_filter(all_names, lambda name, i: meanings[1][i] IS DISTINCT FROM meanings[2][i])
              AS differing
    FROM paired
)
WHERE change_type IS NOT NULL

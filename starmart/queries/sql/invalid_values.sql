-- uses: cleaned
SELECT trans_num, column_name
FROM (
    UNPIVOT (
        SELECT trans_num, gender IN ('F', 'M') AS gender,
               regexp_full_match(state, '[A-Z]{2}') AS state, zip BETWEEN 0 AND 99999 AS zip,
               is_fraud IN (0, 1) AS is_fraud, NOT isinf(amt) AS amt,
               isnan(merch_lat) OR abs(merch_lat) <= 90 AS merch_lat,
               isnan(home_lat) OR abs(home_lat) <= 90 AS home_lat,
               isnan(merch_long) OR abs(merch_long) <= 180 AS merch_long,
               isnan(home_long) OR abs(home_long) <= 180 AS home_long,
               dob <= trans_date_trans_time::DATE AS dob
        FROM cleaned
    ) ON COLUMNS(* EXCLUDE (trans_num)) INTO NAME column_name VALUE is_valid
)
WHERE NOT is_valid

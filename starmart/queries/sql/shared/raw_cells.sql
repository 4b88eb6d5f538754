-- Each present value of the history as text. NaN is not a value.
-- uses: raw
UNPIVOT (
    SELECT source, position, COLUMNS(* EXCLUDE (source, position))::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(isnan(amt), NULL, amt) + 0 AS amt,
            if(isnan(home_lat), NULL, home_lat) + 0 AS home_lat,
            if(isnan(home_long), NULL, home_long) + 0 AS home_long,
            if(isnan(merch_lat), NULL, merch_lat) + 0 AS merch_lat,
            if(isnan(merch_long), NULL, merch_long) + 0 AS merch_long)
        FROM raw
    )
) ON COLUMNS(* EXCLUDE (source, position)) INTO NAME column_name VALUE value

-- The first row of each transaction, with its amount also in exact cents.
-- uses: raw
SELECT *, try_cast(amt::VARCHAR AS DECIMAL(20, 2)) AS cents
FROM raw
QUALIFY position = min(position) OVER (PARTITION BY trans_num)

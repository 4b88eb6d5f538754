-- uses: csv_records
SELECT line_id, cells['trans_num'] AS trans_num,
       CASE WHEN omitted OR flag = 0 THEN false WHEN flag = 1 THEN true END AS is_fraud,
       CASE WHEN omitted THEN 'default' WHEN flag IS NULL THEN 'missing'
            WHEN flag IN (0, 1) THEN 'given' ELSE 'invalid' END AS flag_source
FROM (
    SELECT *, 'is_fraud' NOT IN header AS omitted, cells['is_fraud']::BIGINT AS flag
    FROM csv_records
    WHERE reason IS NULL
)

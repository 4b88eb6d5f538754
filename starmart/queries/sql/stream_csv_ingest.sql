-- uses: csv_records
SELECT file_name, count(line_id) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       count(*) FILTER (reason IS NULL AND try_cast(cells['is_fraud'] AS BIGINT) = 1)
           AS fraud_lines,
       min(moment) FILTER (reason IS NULL) AS first_time,
       max(moment) FILTER (reason IS NULL) AS last_time
FROM csv_headers
LEFT JOIN (
    SELECT *, try_cast(cells['trans_date_trans_time'] AS TIMESTAMP) AS moment FROM csv_records
) USING (file_name)
GROUP BY file_name

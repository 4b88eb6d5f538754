-- uses: cleaned, profile_columns
SELECT (SELECT count(*) FROM raw) AS total_rows,
       (SELECT count(*) FROM profile_columns)::INT AS total_columns,
       (SELECT sum(missing_values) FROM profile_columns)::BIGINT AS missing_values,
       count(*) AS cleaned_rows,
       (SELECT count(*) FROM raw) - count(*) AS duplicate_transactions,
       count(DISTINCT cc_num) AS distinct_cards,
       min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
FROM cleaned

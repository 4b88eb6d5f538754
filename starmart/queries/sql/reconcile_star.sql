-- uses: raw
SELECT category,
       count(*) AS raw_rows, coalesce(sum(cents), 0)::DECIMAL(30, 2) AS raw_amt,
       count(*) FILTER (NOT kept) AS dropped_rows,
       coalesce(sum(cents) FILTER (NOT kept), 0)::DECIMAL(30, 2) AS dropped_amt,
       count(*) FILTER (kept) AS star_rows,
       coalesce(sum(cents) FILTER (kept), 0)::DECIMAL(30, 2) AS star_amt
FROM (
    SELECT category, try_cast(amt::VARCHAR AS DECIMAL(20, 2)) AS cents,
           position = min(position) OVER (PARTITION BY trans_num) AS kept
    FROM raw
)
GROUP BY category

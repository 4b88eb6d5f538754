-- uses: cleaned
SELECT make_date(min(year(trans_date_trans_time)), 1, 1) AS first_day,
       make_date(max(year(trans_date_trans_time)), 12, 31) AS last_day
FROM cleaned

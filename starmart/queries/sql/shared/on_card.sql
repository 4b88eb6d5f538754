-- The cleaned rows that have a card and a time.
-- uses: cleaned
SELECT *, trans_date_trans_time AS moment
FROM cleaned
WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL

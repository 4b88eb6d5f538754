-- uses: cleaned, raw_cells
SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM raw_cells SEMI JOIN cleaned USING (position)
WHERE column_name IN ('merchant', 'category', 'gender', 'city', 'state', 'is_fraud')
GROUP BY column_name, value

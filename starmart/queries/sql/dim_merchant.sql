-- uses: cleaned
SELECT row_number() OVER (ORDER BY min(position)) AS merchant_id,
       merchant AS merchant_name, category
FROM cleaned
GROUP BY merchant, category

-- uses: raw
SELECT * EXCLUDE (position, source) RENAME (merchant AS merchant_name) FROM raw

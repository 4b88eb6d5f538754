-- uses: raw
SELECT * EXCLUDE (position, source) FROM raw

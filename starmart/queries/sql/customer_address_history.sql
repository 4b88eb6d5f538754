-- uses: on_card
WITH moves AS (
    SELECT *, row(street, city, state, zip) IS DISTINCT FROM lag(row(street, city, state, zip))
              OVER (PARTITION BY cc_num ORDER BY moment, position) AS moved
    FROM on_card
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY cc_num ORDER BY moment, position)
              AS version_no
    FROM moves
)
SELECT cc_num, version_no, street, city, state, zip, min(moment) AS valid_from,
       lead(min(moment)) OVER (PARTITION BY cc_num ORDER BY version_no) AS valid_to,
       count(*) AS transactions
FROM numbered
GROUP BY cc_num, version_no, street, city, state, zip

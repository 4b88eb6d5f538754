WITH RECURSIVE people AS (
    SELECT customer_id, cc_num, dob, zip,
           nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'street']), ' ')), '')
    FROM wh_customer
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM people a JOIN people b USING (cc_num)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM people a JOIN people b USING (first_name, last_name, dob)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (dob, street, zip)
),
reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS group_size FROM reach GROUP BY a

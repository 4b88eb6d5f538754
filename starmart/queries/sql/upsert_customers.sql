-- uses: messages
WITH latest AS (
    SELECT min(feed_no) OVER card AS first_feed_no, cc_num,
           {'first_name': "first", 'last_name': "last", 'gender': gender, 'job': job, 'dob': dob,
            'street': street, 'city': city, 'state': state, 'zip': zip::INT} AS sent
    FROM messages
    WHERE cc_num IS NOT NULL AND dob IS NOT NULL
      AND length(rtrim("first", ' ')) <= 50 AND length(rtrim("last", ' ')) <= 50
      AND (length(rtrim(gender, ' ')) > 1 OR length(rtrim(job, ' ')) > 100
           OR length(rtrim(street, ' ')) > 100 OR length(rtrim(city, ' ')) > 100
           OR length(rtrim(state, ' ')) > 2
           OR zip NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
    WINDOW card AS (PARTITION BY cc_num)
    QUALIFY feed_no = max(feed_no) OVER card
),
standing AS (
    SELECT customer_id, cc_num,
           struct_pack(first_name, last_name, gender, job, dob, street, city, state, zip) AS held
    FROM wh_customer
)
SELECT customer_id, cc_num, unnest(coalesce(sent, held)),
       CASE WHEN first_feed_no IS NULL OR sent IS NOT DISTINCT FROM held
            THEN 'unchanged' ELSE 'updated' END AS change_type
FROM standing LEFT JOIN latest USING (cc_num)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM wh_customer)
       + row_number() OVER (ORDER BY first_feed_no), cc_num, unnest(sent), 'inserted'
FROM latest ANTI JOIN standing USING (cc_num)

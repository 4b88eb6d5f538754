WITH profiles AS (
    SELECT customer_id, lpad(right(ltrim(cc_num::VARCHAR, '-'), 4), 4, '0') AS card_last4,
           nullif(gender, '') AS gender, (floor(year(dob) / 10) * 10)::INT AS birth_decade,
           nullif(state, '') AS state
    FROM wh_customer
),
coarser AS (
    SELECT * REPLACE (
        if(count(*) OVER (PARTITION BY gender, birth_decade, state) >= 5, state, NULL) AS state)
    FROM profiles
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY gender, birth_decade, state) >= 5 AS common FROM coarser
)
SELECT customer_id, card_last4, if(common, gender, NULL) AS gender,
       if(common, birth_decade, NULL) AS birth_decade, if(common, state, NULL) AS state,
       count(transaction_id) AS transactions, coalesce(sum(amt), 0)::DECIMAL(30, 2) AS total_amt
FROM counted LEFT JOIN wh_transactions USING (customer_id)
GROUP BY ALL

-- uses: sales
WITH weeks AS (
    SELECT date_trunc('week', full_date)::DATE AS monday, category, count(*) AS transactions,
           sum(amt)::DECIMAL(30, 2) AS total_amt
    FROM sales
    WHERE full_date IS NOT NULL
    GROUP BY ALL
)
SELECT isoyear(w.monday)::INT AS iso_year, weekofyear(w.monday)::INT AS iso_week, w.category,
       w.transactions, w.total_amt,
       (w.total_amt - coalesce(p.total_amt, 0))::DECIMAL(30, 2) AS change_amt
FROM weeks w
LEFT JOIN weeks p ON p.monday = w.monday - 7 AND p.category IS NOT DISTINCT FROM w.category

-- uses: cleaned, value_counts, spelling_variants
WITH RECURSIVE respelled AS (
    SELECT column_name, value AS old_value, coalesce(preferred, value) AS value, counts.row_count
    FROM value_counts counts LEFT JOIN spelling_variants USING (column_name, value)
),
recounted AS (
    SELECT column_name, value, sum(row_count) AS row_count
    FROM respelled WHERE column_name IN ('merchant', 'category', 'city') GROUP BY ALL
),
typos AS MATERIALIZED (
    SELECT a.column_name, a.value, first(b.value ORDER BY b.row_count DESC, b.value) AS suggestion
    FROM recounted a
    JOIN recounted b ON a.column_name = b.column_name AND b.row_count >= 10 * a.row_count
    WHERE CASE WHEN abs(length(a.value) - length(b.value)) <= 1 THEN list_bool_or([
          left(a.value, i) = left(b.value, i) AND (
              substr(a.value, i + 2) IN (substr(b.value, i + 1), substr(b.value, i + 2))
              OR substr(a.value, i + 1) = substr(b.value, i + 2))
          FOR i IN range(length(a.value) + 1)]) END
    GROUP BY ALL
),
steps AS (
    SELECT column_name, old_value, value, 0 AS step FROM respelled
    UNION ALL
    SELECT column_name, old_value, suggestion, step + 1 FROM steps JOIN typos USING (column_name, value)
),
repairs AS (SELECT column_name AS own, old_value, arg_max(value, step) AS value FROM steps GROUP BY ALL),
repaired AS (
    SELECT *,
           (SELECT value FROM repairs WHERE own = 'merchant' AND old_value = merchant) AS new_merchant,
           (SELECT value FROM repairs WHERE own = 'category' AND old_value = category) AS new_category,
           (SELECT value FROM repairs WHERE own = 'gender' AND old_value = gender) AS new_gender,
           (SELECT value FROM repairs WHERE own = 'city' AND old_value = city) AS new_city,
           (SELECT value FROM repairs WHERE own = 'state' AND old_value = state) AS new_state
    FROM cleaned
)
SELECT trans_num, new_merchant AS merchant, new_category AS category, new_gender AS gender,
       new_city AS city, new_state AS state,
       concat_ws(',', if(new_category <> r.category, 'category', NULL),
                 if(new_city <> r.city, 'city', NULL), if(new_gender <> r.gender, 'gender', NULL),
                 if(new_merchant <> r.merchant, 'merchant', NULL),
                 if(new_state <> r.state, 'state', NULL)) AS changed_columns,
       dense_rank() OVER (ORDER BY first_seen) AS merchant_id
FROM (
    SELECT *, min(position) OVER (PARTITION BY new_merchant, new_category) AS first_seen FROM repaired
) r

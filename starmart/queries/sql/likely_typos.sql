-- One edit apart: equal once a character is taken out of one, or out of both at the same place.
-- uses: value_counts
SELECT a.column_name, a.value, a.row_count, arg_min(b.value, b.position) AS suggestion,
       max(b.row_count) AS suggestion_count
FROM value_counts a
JOIN value_counts b ON a.column_name = b.column_name AND b.row_count >= 10 * a.row_count
WHERE a.column_name IN ('merchant', 'category', 'city')
  AND CASE WHEN abs(length(a.value) - length(b.value)) <= 1 THEN list_bool_or([
          left(a.value, i) = left(b.value, i) AND (
              substr(a.value, i + 2) IN (substr(b.value, i + 1), substr(b.value, i + 2))
              OR substr(a.value, i + 1) = substr(b.value, i + 2))
          FOR i IN range(length(a.value) + 1)]) END
GROUP BY ALL

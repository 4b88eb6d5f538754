-- uses: value_counts
SELECT column_name, value, row_count, arg_min(value, position) OVER same_form AS preferred
FROM value_counts
WHERE column_name <> 'is_fraud'
WINDOW same_form AS (
    PARTITION BY column_name, regexp_replace(trim(lower(nfc_normalize(value)), ' '), ' +', ' ', 'g')
)
QUALIFY count(*) OVER same_form > 1

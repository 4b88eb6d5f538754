-- uses: cleaned
WITH per_key AS (
    SELECT dependent, count(DISTINCT [value]) AS variety
    FROM (
        SELECT cc_num, unnest(['first', 'last', 'gender', 'dob', 'job', 'street', 'city', 'state',
                               'zip']) AS dependent,
               unnest(["first", "last", gender, dob::VARCHAR, job, street, city, state,
                       zip::VARCHAR]) AS value
        FROM cleaned
        WHERE cc_num IS NOT NULL
    )
    GROUP BY dependent, cc_num
    UNION ALL
    SELECT 'category', count(DISTINCT [category]) FROM cleaned
    WHERE merchant IS NOT NULL GROUP BY merchant
)
SELECT CASE dependent WHEN 'category' THEN 'merchant' ELSE 'cc_num' END AS determinant, dependent,
       count(variety) AS key_count, count(*) FILTER (variety > 1) AS conflicting_keys,
       coalesce(max(variety), 0) AS most_values
FROM (
    SELECT unnest(['first', 'last', 'gender', 'dob', 'job', 'street', 'city', 'state', 'zip',
                   'category']) AS dependent
)
LEFT JOIN per_key USING (dependent)
GROUP BY dependent

-- uses: export_findings
WITH marked AS (
    SELECT *,
           CASE WHEN row_key IS NULL OR count(*) OVER (PARTITION BY table_name, row_key) > 1
                    THEN 'primary_key'
                WHEN list_bool_or(map_values(not_null)) THEN 'not_null'
                WHEN list_bool_or(map_values(too_long)) THEN 'length'
                WHEN list_bool_or(map_values(type_domain)) THEN 'type_domain' END AS fault
    FROM (SELECT DISTINCT ON (table_name, content) * FROM export_findings)
),
loaded AS (SELECT table_name || row_key AS member FROM marked WHERE fault IS NULL)
SELECT table_name, row_key,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN customer_ref IS NOT NULL AND 'customer' || customer_ref NOT IN (FROM loaded)
              OR merchant_ref IS NOT NULL AND 'merchant' || merchant_ref NOT IN (FROM loaded)
              OR date_ref IS NOT NULL AND 'date' || date_ref NOT IN (FROM loaded) THEN 'foreign_key'
            ELSE 'loaded' END AS outcome
FROM marked

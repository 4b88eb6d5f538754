-- uses: cleaned, dim_merchant
SELECT trans_num, merchant, t.category, merchant_id
FROM cleaned t
LEFT JOIN dim_merchant m
  ON t.merchant IS NOT DISTINCT FROM m.merchant_name AND t.category IS NOT DISTINCT FROM m.category

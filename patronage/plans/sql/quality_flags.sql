-- Every line with revenue, the five defect flags and include_clean.
SELECT *, NOT (is_cancelled OR is_missing_customer OR is_return OR is_invalid_price OR is_bad_date) AS include_clean
FROM (
  SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue,
         starts_with(invoice_no, 'C') AS is_cancelled,
         customer_id IS NULL AS is_missing_customer,
         coalesce(quantity <= 0, false) AS is_return,
         coalesce(unit_price <= 0, false) AS is_invalid_price,
         invoice_date IS NULL AS is_bad_date
  FROM invoice_lines
)

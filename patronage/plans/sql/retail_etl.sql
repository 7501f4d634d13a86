-- Clean lines of the CSV export rows: parsed numbers, dates and ids; five defect flags.
WITH p AS (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
         CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(Quantity), '\.0+$', '') AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M:%S') END AS invoice_date,
         TRY_CAST(trim(UnitPrice) AS DECIMAL(12,4)) AS unit_price,
         CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(CustomerID), '\.0+$', '') AS BIGINT) END AS customer_id,
         Country AS country
  FROM retail_csv_rows
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue
FROM p
WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)

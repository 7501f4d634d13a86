-- The six analytic columns of every clean line.
SELECT customer_id, invoice_no, invoice_date, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue, stock_code, country
FROM invoice_lines
WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)

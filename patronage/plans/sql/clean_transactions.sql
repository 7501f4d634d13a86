-- Clean lines with revenue; a null quantity or price does not disqualify.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue
FROM invoice_lines
WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)

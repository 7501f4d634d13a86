-- Lines, invoices, customers and products of the clean table.
SELECT count(*) AS lines, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT stock_code) AS products
FROM invoice_lines
WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)

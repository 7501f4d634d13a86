-- Ten customers with the highest revenue up to the cutoff.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue, orders
FROM (
  SELECT customer_id, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, count(DISTINCT invoice_no) AS orders
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id
)
ORDER BY rank LIMIT 10

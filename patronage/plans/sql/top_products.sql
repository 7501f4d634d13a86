-- Ten products with the highest revenue in the quarter before the cutoff.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code COLLATE "binary") AS INTEGER) AS rank, stock_code, revenue, units, orders
FROM (
  SELECT stock_code, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT invoice_no) AS orders
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date > TIMESTAMP '2021-07-01 00:00:00' AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00')
  GROUP BY stock_code
)
ORDER BY rank LIMIT 10

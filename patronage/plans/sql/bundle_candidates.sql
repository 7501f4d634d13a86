-- Product pairs that stand together in at least 1% of all orders.
WITH u AS (
  SELECT DISTINCT customer_id, invoice_no, stock_code FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00'
), t AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, invoice_no FROM u)),
p AS (SELECT stock_code, count(*) AS k FROM u GROUP BY stock_code),
c AS (
  SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS k
  FROM u x JOIN u y ON x.customer_id = y.customer_id AND x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
  GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, c.k AS orders_together, c.k / pa.k AS share_of_a, c.k / pb.k AS share_of_b,
       CAST(c.k AS DOUBLE) * n / (CAST(pa.k AS DOUBLE) * pb.k) AS lift
FROM c JOIN p pa ON pa.stock_code = a JOIN p pb ON pb.stock_code = b, t WHERE 100 * c.k >= n

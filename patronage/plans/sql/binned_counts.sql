-- Tenure histogram on fixed right-closed day edges, empty bins kept.
WITH o AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no
), l AS (
  SELECT customer_id, count(DISTINCT stock_code) AS pd FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id
), c AS (
  SELECT customer_id, min(order_date) AS f, max(order_date) AS la, count(*) AS n, sum(order_value) AS rev
  FROM o GROUP BY customer_id
), s0 AS (
  SELECT c.customer_id,
         CAST(date_sub('day', f, TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS tenure_days,
         CASE WHEN date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') >= 90 THEN 1 ELSE 0 END AS event,
         CAST(CASE WHEN date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') >= 90 THEN date_sub('day', f, la) + 90
              ELSE date_sub('day', f, TIMESTAMP '2021-09-30 00:00:00') END AS DOUBLE) AS duration,
         CAST(n AS DOUBLE) AS n_orders, ln(1 + CAST(rev AS DOUBLE) / n) AS lmv, CAST(pd AS DOUBLE) AS product_diversity
  FROM c JOIN l USING (customer_id)
), s AS (SELECT * FROM s0 WHERE duration > 0 AND tenure_days > 0),
m AS (SELECT avg(n_orders) AS mn, avg(lmv) AS ml, avg(product_diversity) AS mp FROM s),
k AS (SELECT s.*, exp(-0.12 * (n_orders - mn) - 0.06 * (lmv - ml) - 0.008 * (product_diversity - mp)) AS risk FROM s, m),
e AS (SELECT * FROM (VALUES (1, 0.0, 90.0), (2, 90.0, 180.0), (3, 180.0, 270.0), (4, 270.0, 360.0), (5, 360.0, 450.0),
                            (6, 450.0, 540.0), (7, 540.0, 630.0), (8, 630.0, 720.0), (9, 720.0, 900.0), (10, 900.0, 1825.0))
      AS t(bin, lower, upper))
SELECT CAST(e.bin AS INTEGER) AS bin, CAST(e.lower AS DOUBLE) AS lower, CAST(e.upper AS DOUBLE) AS upper,
       CAST(count(s.tenure_days) AS BIGINT) AS n
FROM e LEFT JOIN s ON (s.tenure_days > e.lower OR (e.bin = 1 AND s.tenure_days >= e.lower)) AND s.tenure_days <= e.upper
GROUP BY e.bin, e.lower, e.upper

-- Schoenfeld residuals of each churn event under the report coefficients (Efron mean over the risk set).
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
per AS (SELECT duration AS t, sum(event) AS d, sum(risk) AS rs FROM k GROUP BY duration),
knots AS (
  SELECT t, sum(d / rset) OVER (ORDER BY t) AS h
  FROM (SELECT t, d, sum(rs) OVER (ORDER BY t DESC) AS rset FROM per)
),
ends AS (SELECT min(t) AS t_first, arg_min(h, t) AS h_first, max(t) AS t_last, arg_max(h, t) AS h_last FROM knots),
x AS (
  SELECT customer_id, duration, event, risk,
         n_orders AS x0, lmv AS x1, product_diversity AS x2 FROM k
), pd AS (
  SELECT duration AS t, sum(risk) AS s0, sum(risk * x0) AS a0, sum(risk * x1) AS a1, sum(risk * x2) AS a2,
         sum(event) AS d, sum(CASE WHEN event = 1 THEN risk ELSE 0 END) AS d0,
         sum(CASE WHEN event = 1 THEN risk * x0 ELSE 0 END) AS e0,
         sum(CASE WHEN event = 1 THEN risk * x1 ELSE 0 END) AS e1,
         sum(CASE WHEN event = 1 THEN risk * x2 ELSE 0 END) AS e2
  FROM x GROUP BY duration
), rs AS (
  SELECT t, d, d0, e0, e1, e2,
         sum(s0) OVER (ORDER BY t DESC) AS r0, sum(a0) OVER (ORDER BY t DESC) AS r10,
         sum(a1) OVER (ORDER BY t DESC) AS r11, sum(a2) OVER (ORDER BY t DESC) AS r12
  FROM pd
), mu AS (
  SELECT t,
         avg((r10 - l / d * e0) / (r0 - l / d * d0)) AS m0,
         avg((r11 - l / d * e1) / (r0 - l / d * d0)) AS m1,
         avg((r12 - l / d * e2) / (r0 - l / d * d0)) AS m2
  FROM rs, LATERAL (SELECT unnest(range(0, CAST(d AS BIGINT))) AS l)
  WHERE d > 0 GROUP BY t
)
SELECT x.customer_id, x.duration, v.covariate, v.residual
FROM x JOIN mu ON mu.t = x.duration,
     LATERAL (VALUES ('n_orders', x.x0 - mu.m0), ('log_monetary_value', x.x1 - mu.m1), ('product_diversity', x.x2 - mu.m2)) v(covariate, residual)
WHERE x.event = 1

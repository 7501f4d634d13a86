-- Harrell's concordance of the report risk scores, by explicit pair enumeration.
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
pr AS (
  SELECT count(*) AS pairs,
         sum(CASE WHEN i.risk > j.risk THEN 1.0 WHEN i.risk = j.risk THEN 0.5 ELSE 0.0 END) AS score
  FROM k i JOIN k j ON i.event = 1 AND i.customer_id <> j.customer_id
    AND (j.duration > i.duration OR (j.event = 0 AND j.duration = i.duration))
)
SELECT pairs, CASE WHEN pairs > 0 THEN score / pairs END AS c_index,
       CASE WHEN pairs = 0 THEN NULL WHEN score / pairs < 0.5 THEN 'poor' WHEN score / pairs < 0.6 THEN 'weak'
            WHEN score / pairs < 0.7 THEN 'moderate' ELSE 'good' END AS band,
       CASE WHEN pairs > 0 THEN score / pairs >= 0.6 END AS acceptable
FROM pr

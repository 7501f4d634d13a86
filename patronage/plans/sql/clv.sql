-- 180-day value from BG/NBD r=0.8, alpha=50, a=0.7, b=2.5 and Gamma-Gamma p=2.2, q=3.4, v=60, no fallback.
WITH RECURSIVE r AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
         CAST(date_sub('day', min(order_date), max(order_date)) AS DOUBLE) AS recency,
         CAST(date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS T,
         CASE WHEN count(*) > 1 THEN avg(CAST(order_value AS DOUBLE)) END AS monetary_value
  FROM (SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
        FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no)
  GROUP BY customer_id HAVING date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') > 0),
p AS (
  SELECT customer_id, frequency AS x, recency AS tx, T, monetary_value AS m,
         CASE WHEN frequency = 0 THEN 1.0
              ELSE 1.0 / (1.0 + 0.7 / (2.5 + frequency - 1.0) * power((50.0 + T) / (50.0 + recency), 0.8 + frequency)) END AS pa,
         180.0 / (50.0 + T + 180.0) AS z, 0.7 + 2.5 + frequency - 1.0 AS c
  FROM r
), s(customer_id, k, u, f) AS (
  SELECT customer_id, 0, 1.0::DOUBLE, 1.0::DOUBLE FROM p
  UNION ALL
  SELECT s.customer_id, s.k + 1,
         s.u * (0.8 + p.x + s.k) * (2.5 + p.x + s.k) * p.z / ((p.c + s.k) * (s.k + 1)),
         s.f + s.u * (0.8 + p.x + s.k) * (2.5 + p.x + s.k) * p.z / ((p.c + s.k) * (s.k + 1))
  FROM s JOIN p USING (customer_id) WHERE s.k < 3000
), f AS (SELECT customer_id, arg_max(f, k) AS f FROM s GROUP BY customer_id),
e AS (
  SELECT p.*, p.pa * p.c / (0.7 - 1.0) * (1.0 - power(1.0 - p.z, 0.8 + p.x) * f.f) AS e
  FROM p JOIN f USING (customer_id)
), g AS (
  SELECT e.*, CASE WHEN x > 0 AND m > 0 THEN 2.2 * (60.0 + x * m) / (2.2 * x + 3.4 - 1.0) END AS a_gg,
         avg(CASE WHEN x > 0 AND m > 0 THEN m END) OVER () AS mean_m
  FROM e
)
SELECT customer_id, e AS pred_purchases, a_gg AS pred_aov, e * a_gg AS clv, a_gg IS NOT NULL AS has_valid_clv FROM g

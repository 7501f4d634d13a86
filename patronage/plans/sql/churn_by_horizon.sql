-- Churn probabilities at 7 to 365 days side by side.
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
k AS (SELECT s.*, greatest(exp(-0.12 * (n_orders - mn) - 0.06 * (lmv - ml) - 0.008 * (product_diversity - mp)), 1e-300) AS risk FROM s, m),
per AS (SELECT duration AS t, sum(event) AS d, sum(risk) AS rs FROM k GROUP BY duration),
knots AS (
  SELECT t, sum(d / rset) OVER (ORDER BY t) AS h
  FROM (SELECT t, d, sum(rs) OVER (ORDER BY t DESC) AS rset FROM per)
),
ends AS (SELECT min(t) AS t_first, arg_min(h, t) AS h_first, max(t) AS t_last, arg_max(h, t) AS h_last FROM knots),
b AS (SELECT k.*, (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + (k.tenure_days - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= k.tenure_days), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= k.tenure_days), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= k.tenure_days), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= k.tenure_days), (SELECT h_last FROM ends)) AS h) k2) AS s0 FROM k WHERE k.event = 0)
SELECT k.customer_id, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 7) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 7)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 7)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 7)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 7)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_7, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 30) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 30)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 30)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 30)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 30)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_30, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 60) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 60)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 60)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 60)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 60)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_60, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 90) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 90)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 90)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 90)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 90)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_90, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 180) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 180)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 180)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 180)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 180)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_180, CASE WHEN s0 <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 1.0 - (SELECT CASE WHEN k2.t > k1.t THEN exp(-k1.h * k.risk) + ((k.tenure_days + 365) - k1.t) / (k2.t - k1.t) * (exp(-k2.h * k.risk) - exp(-k1.h * k.risk))
             ELSE exp(-k1.h * k.risk) END
 FROM (SELECT coalesce((SELECT arg_max(t, t) FROM knots WHERE t <= (k.tenure_days + 365)), (SELECT t_first FROM ends)) AS t,
              coalesce((SELECT arg_max(h, t) FROM knots WHERE t <= (k.tenure_days + 365)), (SELECT h_first FROM ends)) AS h) k1,
      (SELECT coalesce((SELECT arg_min(t, t) FROM knots WHERE t >= (k.tenure_days + 365)), (SELECT t_last FROM ends)) AS t,
              coalesce((SELECT arg_min(h, t) FROM knots WHERE t >= (k.tenure_days + 365)), (SELECT h_last FROM ends)) AS h) k2) / s0)) END AS p_365 FROM b AS k

-- Kaplan-Meier curve of the 90-day churn outcome, with a row at time 0.
WITH o AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS order_date
  FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00'
  GROUP BY customer_id, invoice_no
), c AS (
  SELECT customer_id,
         date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') AS tenure,
         date_sub('day', max(order_date), TIMESTAMP '2021-09-30 00:00:00') AS since_last,
         date_sub('day', min(order_date), max(order_date)) AS span
  FROM o GROUP BY customer_id
), s AS (
  SELECT CASE WHEN since_last >= 90 THEN span + 90 ELSE tenure END AS duration,
         CASE WHEN since_last >= 90 THEN 1 ELSE 0 END AS event, tenure
  FROM c
), per AS (
  SELECT duration, count(*) AS n, sum(event) AS events FROM s
  WHERE duration > 0 AND tenure > 0 GROUP BY duration
), r AS (
  SELECT duration, events, sum(n) OVER (ORDER BY duration DESC) AS at_risk FROM per
)
SELECT 0.0::DOUBLE AS time, 1.0::DOUBLE AS survival, (SELECT sum(n) FROM per)::BIGINT AS at_risk, 0::BIGINT AS events
UNION ALL
SELECT duration::DOUBLE, product(1 - events / at_risk) OVER (ORDER BY duration), at_risk::BIGINT, events::BIGINT FROM r

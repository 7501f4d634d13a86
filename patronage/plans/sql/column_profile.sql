-- Count, mean, sample deviation, extremes and quartiles of each RFM measure.
WITH r AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
         CAST(date_sub('day', min(order_date), max(order_date)) AS DOUBLE) AS recency,
         CAST(date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS T,
         CASE WHEN count(*) > 1 THEN avg(CAST(order_value AS DOUBLE)) END AS monetary_value
  FROM (SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no) GROUP BY customer_id HAVING date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') > 0),
v AS (
  SELECT 'frequency' AS column_name, frequency AS x FROM r UNION ALL
  SELECT 'recency', recency FROM r UNION ALL
  SELECT 'T', T FROM r UNION ALL
  SELECT 'monetary_value', monetary_value FROM r
)
SELECT column_name, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name

-- RFM of every backtest split at its training cutoff.
WITH u AS (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0),
o AS (
  SELECT s.split_id, s.train_cutoff, u.customer_id, u.invoice_no, min(u.invoice_date) AS order_date, sum(u.revenue) AS order_value
  FROM u JOIN backtest_splits s ON u.invoice_date <= s.train_cutoff
  GROUP BY ALL
)
SELECT split_id, customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
       CAST(date_sub('day', min(order_date), max(order_date)) AS DOUBLE) AS recency,
       CAST(date_sub('day', min(order_date), any_value(train_cutoff)) AS DOUBLE) AS T,
       CASE WHEN count(*) > 1 THEN avg(CAST(order_value AS DOUBLE)) END AS monetary_value
FROM o GROUP BY split_id, customer_id HAVING date_sub('day', min(order_date), any_value(train_cutoff)) > 0

-- Features of active customers at each month start, and whether they bought in the 90 days after it.
WITH u AS (
  SELECT customer_id, invoice_no, stock_code, invoice_date, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0
), snapshots AS (
  SELECT s FROM generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2021-10-01', INTERVAL 1 MONTH) AS g(s)
), o AS (
  SELECT s, customer_id, invoice_no, min(invoice_date) AS d, sum(revenue) AS v
  FROM snapshots JOIN u ON invoice_date <= s GROUP BY ALL
), c AS (
  SELECT s, customer_id, date_sub('day', min(d), s) AS tenure, date_sub('day', max(d), s) AS recency, count(*) AS n, sum(v) AS v
  FROM o GROUP BY s, customer_id
), p AS (
  SELECT s, customer_id, count(DISTINCT stock_code) AS products FROM snapshots JOIN u ON invoice_date <= s GROUP BY s, customer_id
), later AS (
  SELECT DISTINCT s, customer_id FROM snapshots JOIN u ON invoice_date > s AND invoice_date <= s + INTERVAL 90 DAY
)
SELECT CAST(s AS DATE) AS snapshot, customer_id, CAST(tenure AS DOUBLE) AS tenure_days, CAST(recency AS DOUBLE) AS recency_from_cutoff,
       CAST(n AS DOUBLE) AS n_orders, CAST(v AS DOUBLE) / n AS monetary_value, CAST(products AS DOUBLE) AS product_diversity,
       CAST((s, customer_id) NOT IN (SELECT (s, customer_id) FROM later) AS INTEGER) AS lapsed
FROM c JOIN p USING (s, customer_id) WHERE tenure > 0 AND recency < 90

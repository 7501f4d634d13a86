-- Long model matrices of every candidate covariate set.
WITH o AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no
), l AS (
  SELECT customer_id, count(DISTINCT stock_code) AS pd, bool_or(country = 'United Kingdom') AS uk
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id
), c AS (
  SELECT customer_id, min(order_date) AS f, max(order_date) AS la, count(*) AS n, sum(order_value) AS rev
  FROM o GROUP BY customer_id
), s AS (
  SELECT c.customer_id,
         CAST(date_sub('day', f, TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS tenure_days,
         CAST(date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS recency_from_cutoff,
         CASE WHEN date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') >= 90 THEN 1 ELSE 0 END AS event,
         CAST(CASE WHEN date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') >= 90 THEN date_sub('day', f, la) + 90
              ELSE date_sub('day', f, TIMESTAMP '2021-09-30 00:00:00') END AS DOUBLE) AS duration,
         CAST(n AS DOUBLE) AS n_orders,
         CAST(rev AS DOUBLE) / n AS monetary_value,
         CAST(pd AS DOUBLE) AS product_diversity,
         CAST(coalesce(uk, false) AS INTEGER) AS is_uk
  FROM c JOIN l USING (customer_id)
),
v AS (
  SELECT customer_id, duration, event, 'n_orders' AS covariate, n_orders AS value FROM s WHERE duration > 0 AND tenure_days > 0
  UNION ALL SELECT customer_id, duration, event, 'monetary_value', monetary_value FROM s WHERE duration > 0 AND tenure_days > 0
  UNION ALL SELECT customer_id, duration, event, 'log_monetary_value', ln(1 + monetary_value) FROM s WHERE duration > 0 AND tenure_days > 0
  UNION ALL SELECT customer_id, duration, event, 'product_diversity', product_diversity FROM s WHERE duration > 0 AND tenure_days > 0
  UNION ALL SELECT customer_id, duration, event, 'log_product_diversity', ln(1 + product_diversity) FROM s WHERE duration > 0 AND tenure_days > 0
), m AS (SELECT model_id, unnest(covariates) AS covariate FROM covariate_sets)
SELECT m.model_id, v.customer_id, v.covariate, v.duration, v.event, v.value FROM m JOIN v USING (covariate)

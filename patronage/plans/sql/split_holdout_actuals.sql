-- Holdout actuals of every split's training customers, plus one row per split for everyone else.
WITH u AS (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0),
tr AS (
  SELECT s.split_id, u.customer_id FROM u JOIN backtest_splits s ON u.invoice_date <= s.train_cutoff
  GROUP BY s.split_id, u.customer_id, s.train_cutoff HAVING date_sub('day', min(u.invoice_date), s.train_cutoff) > 0
), h AS (
  SELECT s.split_id, u.customer_id, u.invoice_no, u.revenue FROM u JOIN backtest_splits s
  ON u.invoice_date > s.train_cutoff AND u.invoice_date <= s.test_cutoff
)
SELECT tr.split_id, tr.customer_id, count(DISTINCT h.invoice_no) AS actual_purchases,
       CAST(coalesce(sum(h.revenue), 0) AS DECIMAL(38,4)) AS actual_revenue
FROM tr LEFT JOIN h ON h.split_id = tr.split_id AND h.customer_id = tr.customer_id
GROUP BY tr.split_id, tr.customer_id
UNION ALL
SELECT s.split_id, NULL::BIGINT, coalesce(x.p, 0), CAST(coalesce(x.r, 0) AS DECIMAL(38,4))
FROM backtest_splits s LEFT JOIN (
  SELECT h.split_id, count(DISTINCT h.invoice_no) AS p, sum(h.revenue) AS r
  FROM h ANTI JOIN tr ON tr.split_id = h.split_id AND tr.customer_id = h.customer_id
  GROUP BY h.split_id
) x ON x.split_id = s.split_id

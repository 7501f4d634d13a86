-- Most frequent non-null country per customer over clean lines; ties to the smallest value.
WITH cl AS (
  SELECT customer_id, country FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)
), per AS (
  SELECT customer_id, country, count(*) AS n FROM cl WHERE country IS NOT NULL GROUP BY ALL
), best AS (
  SELECT customer_id, country, n,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country COLLATE "binary" ASC) AS rk
  FROM per
)
SELECT c.customer_id, coalesce(b.country, 'Unknown') AS country, coalesce(b.n, 0) AS n_lines
FROM (SELECT DISTINCT customer_id FROM cl) c LEFT JOIN best b ON b.customer_id = c.customer_id AND b.rk = 1

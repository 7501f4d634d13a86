-- Five products per active customer with the highest summed match to what the customer has bought.
WITH u AS (
  SELECT * FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00'
), o AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS d FROM u GROUP BY customer_id, invoice_no
), active AS (
  SELECT customer_id FROM o GROUP BY customer_id
  HAVING date_sub('day', max(d), TIMESTAMP '2021-09-30 00:00:00') < 90 AND date_sub('day', min(d), TIMESTAMP '2021-09-30 00:00:00') > 0
), b AS (
  SELECT DISTINCT customer_id, stock_code FROM u WHERE regexp_matches(stock_code, '^[0-9]')
), buyers AS (
  SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code
), m AS (
  SELECT x.stock_code AS i, y.stock_code AS j, count(*) AS n FROM b x JOIN b y USING (customer_id) WHERE x.stock_code <> y.stock_code GROUP BY ALL
), match AS (
  SELECT i, j, m.n / sqrt(CAST(p.n AS DOUBLE) * q.n) AS match FROM m JOIN buyers p ON p.stock_code = i JOIN buyers q ON q.stock_code = j
), s AS (
  SELECT customer_id, j AS stock_code, round(sum(match), 9) AS score FROM active JOIN b USING (customer_id) JOIN match ON i = b.stock_code GROUP BY ALL
), r AS (
  SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rank, stock_code, score
  FROM s ANTI JOIN b USING (customer_id, stock_code) WHERE score > 0
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, stock_code, score FROM r WHERE rank <= 5

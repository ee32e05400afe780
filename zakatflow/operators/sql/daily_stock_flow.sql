WITH mv AS (
  SELECT kind, CAST(created_at AS DATE) AS day, CASE WHEN kind = 'rice' THEN rice_kg ELSE cash_due END AS collected,
         CAST(NULL AS DECIMAL(18,2)) AS disbursed, CAST(NULL AS DECIMAL(18,2)) AS donations
  FROM payment WHERE kind IN ('rice', 'cash')
  UNION ALL
  SELECT kind, CAST(created_at AS DATE), NULL, amount, NULL
  FROM disbursement WHERE kind IN ('rice', 'cash') AND status IS DISTINCT FROM 'cancelled'
  UNION ALL
  SELECT 'cash', CAST(created_at AS DATE), NULL, NULL, amount FROM donation
), g AS (
  SELECT kind, day, coalesce(sum(collected), 0) AS c, coalesce(sum(disbursed), 0) AS d, coalesce(sum(donations), 0) AS n
  FROM mv GROUP BY kind, day
)
SELECT kind, day, CAST(c AS DECIMAL(18,2)) AS collected, CAST(d AS DECIMAL(18,2)) AS disbursed,
       CAST(n AS DECIMAL(18,2)) AS donations, CAST(c - d AS DECIMAL(18,2)) AS net,
       CAST(sum(c - d) OVER (PARTITION BY kind ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS stock
FROM g

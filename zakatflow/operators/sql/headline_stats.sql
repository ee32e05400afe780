WITH s AS (
  SELECT (SELECT count(*) FROM payment) AS n,
         (SELECT CAST(sum(rice_kg) AS DECIMAL(18,2)) FROM payment WHERE kind = 'rice') AS rice,
         (SELECT CAST(sum(paid) AS DECIMAL(18,2)) FROM payment WHERE kind = 'cash') AS cash,
         (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM donation) AS don
)
SELECT 1 AS sort_order, 'payments' AS label, CAST(n AS BIGINT) AS count, CAST(NULL AS VARCHAR) AS text FROM s
UNION ALL SELECT 2, 'rice', NULL, CAST(rice AS VARCHAR) || ' kg' FROM s
UNION ALL SELECT 3, 'cash_paid', NULL, 'Rp ' || format('{:,}', CAST(round(cash, 0) AS HUGEINT)) FROM s
UNION ALL SELECT 4, 'donations', NULL, 'Rp ' || format('{:,}', CAST(round(don, 0) AS HUGEINT)) FROM s

WITH per AS (
  SELECT unit_id, count(*) AS payments,
         coalesce(sum(CASE WHEN kind = 'rice' THEN rice_kg END), 0) AS rice_kg,
         coalesce(sum(CASE WHEN kind = 'cash' THEN cash_due END), 0) AS cash_due,
         sum(paid) AS paid, sum(change_due) AS change_due
  FROM payment GROUP BY unit_id
), rep AS (
  SELECT u.id AS unit_id, u.code,
         coalesce(p.payments, 0) AS payments, coalesce(p.rice_kg, 0) AS rice_kg,
         coalesce(p.cash_due, 0) AS cash_due, p.paid, p.change_due
  FROM unit u LEFT JOIN per p ON p.unit_id = u.id
)
SELECT 'unit' AS row_type, unit_id, code, CAST(payments AS BIGINT) AS payments,
       CAST(rice_kg AS DECIMAL(18,2)) AS rice_kg, CAST(cash_due AS DECIMAL(18,2)) AS cash_due,
       CAST(paid AS DECIMAL(18,2)) AS paid, CAST(change_due AS DECIMAL(18,2)) AS change_due,
       CAST(NULL AS DECIMAL(18,2)) AS donations
FROM rep
UNION ALL
SELECT 'total', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       CAST((SELECT coalesce(sum(payments), 0) FROM rep) AS BIGINT),
       CAST((SELECT coalesce(sum(rice_kg), 0) FROM rep) AS DECIMAL(18,2)),
       CAST((SELECT coalesce(sum(cash_due), 0) FROM rep) AS DECIMAL(18,2)),
       CAST((SELECT coalesce(sum(paid), 0) FROM rep) AS DECIMAL(18,2)),
       CAST((SELECT coalesce(sum(change_due), 0) FROM rep) AS DECIMAL(18,2)),
       CAST((SELECT coalesce(sum(amount), 0) FROM donation) AS DECIMAL(18,2))

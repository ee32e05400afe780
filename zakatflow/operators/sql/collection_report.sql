WITH per AS (
  SELECT unit_id, count(*) AS payments,
         coalesce(sum(CASE WHEN kind = 'rice' THEN rice_kg END), 0) AS rice_kg,
         coalesce(sum(CASE WHEN kind = 'cash' THEN cash_due END), 0) AS cash_due,
         sum(paid) AS paid, sum(change_due) AS change_due
  FROM payment GROUP BY unit_id
)
SELECT u.id AS unit_id, u.code, u.head,
       CAST(row_number() OVER (ORDER BY lower(u.code), u.id) AS INTEGER) AS sort_order,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.rice_kg, 0) AS DECIMAL(18,2)) AS rice_kg,
       CAST(coalesce(p.cash_due, 0) AS DECIMAL(18,2)) AS cash_due,
       CAST(p.paid AS DECIMAL(18,2)) AS paid,
       CAST(p.change_due AS DECIMAL(18,2)) AS change_due
FROM unit u LEFT JOIN per p ON p.unit_id = u.id

WITH pc AS (SELECT payment_id, count(*) AS n FROM payer GROUP BY payment_id),
per AS (
  SELECT p.unit_id, count(*) AS payments, sum(p.headcount) AS headcount,
         coalesce(sum(CASE WHEN p.kind = 'rice' THEN p.rice_kg END), 0) AS rice_kg,
         coalesce(sum(CASE WHEN p.kind = 'cash' THEN p.paid END), 0) AS cash_paid,
         sum(p.change_due) AS change_due, coalesce(sum(pc.n), 0) AS named_payers
  FROM payment p LEFT JOIN pc ON pc.payment_id = p.id GROUP BY p.unit_id
)
SELECT u.id AS unit_id, u.code, u.head,
       CAST(row_number() OVER (ORDER BY lower(u.code), u.id) AS INTEGER) AS sort_order,
       CAST(coalesce(per.payments, 0) AS BIGINT) AS payments,
       CAST(per.headcount AS BIGINT) AS headcount,
       CAST(coalesce(per.rice_kg, 0) AS DECIMAL(18,2)) AS rice_kg,
       CAST(coalesce(per.cash_paid, 0) AS DECIMAL(18,2)) AS cash_paid,
       CAST(per.change_due AS DECIMAL(18,2)) AS change_due,
       CAST(coalesce(per.named_payers, 0) AS BIGINT) AS named_payers
FROM unit u LEFT JOIN per ON per.unit_id = u.id

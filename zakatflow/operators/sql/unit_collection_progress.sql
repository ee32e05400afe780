WITH r AS (SELECT unit_id, max(households) AS registered FROM household_register GROUP BY 1),
p AS (SELECT unit_id, count(*) AS paid FROM payment GROUP BY 1)
SELECT u.id AS unit_id, u.code, r.registered, coalesce(p.paid, 0) AS paid,
  CASE WHEN r.registered > 0 THEN CAST(((2000 * coalesce(p.paid, 0) + r.registered) // (2 * r.registered)) / 10 AS DECIMAL(18, 1)) END AS share
FROM unit u LEFT JOIN r ON r.unit_id = u.id LEFT JOIN p ON p.unit_id = u.id

WITH v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
), per AS (
  SELECT unit_id, count(*) AS payments, coalesce(sum(value), 0) AS value, coalesce(sum(paid), 0) AS paid,
         count(*) FILTER (WHERE paid >= value) AS settled,
         count(*) FILTER (WHERE NOT coalesce(paid >= value, false)) AS unsettled,
         sum(CASE WHEN paid > value THEN paid - value ELSE 0 END) AS surplus
  FROM v GROUP BY unit_id
)
SELECT u.id AS unit_id, u.code,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.value, 0) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(p.settled, 0) AS BIGINT) AS settled,
       CAST(coalesce(p.unsettled, 0) AS BIGINT) AS unsettled,
       CAST(coalesce(p.surplus, 0) AS DECIMAL(18,2)) AS surplus
FROM unit u LEFT JOIN per p ON p.unit_id = u.id

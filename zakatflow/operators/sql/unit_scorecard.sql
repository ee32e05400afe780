WITH pc AS (SELECT payment_id, count(*) AS n FROM payer GROUP BY payment_id),
v AS (
  SELECT p.*, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value, pc.n AS n_payers
  FROM payment p LEFT JOIN pc ON pc.payment_id = p.id
), per AS (
  SELECT unit_id, count(*) AS payments, sum(headcount) AS headcount, sum(n_payers) AS named_payers,
         coalesce(sum(value), 0) AS value,
         count(*) FILTER (WHERE paid >= value) AS settled,
         count(*) FILTER (WHERE paid < value) AS unsettled,
         sum(CASE WHEN paid > value THEN paid - value ELSE 0 END) AS surplus,
         sum(paid) FILTER (WHERE kind = 'cash') AS cash_paid
  FROM v GROUP BY unit_id
)
SELECT u.id AS unit_id, u.code, d.code AS district_code,
       CAST(coalesce(per.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(per.headcount, 0) AS BIGINT) AS headcount,
       CAST(coalesce(per.named_payers, 0) AS BIGINT) AS named_payers,
       CAST(coalesce(per.value, 0) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(per.settled, 0) AS BIGINT) AS settled,
       CAST(coalesce(per.unsettled, 0) AS BIGINT) AS unsettled,
       CAST(coalesce(per.surplus, 0) AS DECIMAL(18,2)) AS surplus,
       CAST(coalesce(per.cash_paid, 0) AS DECIMAL(18,2)) AS cash_paid
FROM unit u LEFT JOIN district d ON d.id = u.district_id LEFT JOIN per ON per.unit_id = u.id

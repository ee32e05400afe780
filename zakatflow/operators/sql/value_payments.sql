WITH v AS (
  SELECT *, CAST(CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS DECIMAL(18,2)) AS value FROM payment
)
SELECT id AS payment_id, unit_id, kind, value,
       CASE WHEN paid >= value THEN 'settled' ELSE 'unsettled' END AS settlement,
       CAST(CASE WHEN paid > value THEN paid - value ELSE 0 END AS DECIMAL(18,2)) AS surplus
FROM v

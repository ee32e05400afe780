WITH v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
)
SELECT CAST((SELECT count(*) FROM v) AS BIGINT) AS payments,
       CAST((SELECT coalesce(sum(value), 0) FROM v) AS DECIMAL(18,2)) AS total_value,
       CAST((SELECT count(*) FILTER (WHERE paid < value) FROM v) AS BIGINT) AS underpaid,
       CAST((SELECT coalesce(sum(amount), 0) FROM donation) AS DECIMAL(18,2)) AS donations,
       CAST((SELECT count(*) FROM staff) AS BIGINT) AS staff

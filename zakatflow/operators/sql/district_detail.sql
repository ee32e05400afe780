WITH v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
), rows AS (
  SELECT u.district_id, u.id AS unit_id, u.code,
         (SELECT count(*) FROM v WHERE v.unit_id = u.id) AS payments,
         (SELECT coalesce(sum(value), 0) FROM v WHERE v.unit_id = u.id) AS value,
         (SELECT count(*) FROM v WHERE v.unit_id = u.id AND v.paid >= v.value) AS settled
  FROM unit u WHERE u.district_id IN (SELECT id FROM district)
)
SELECT district_id, 'unit' AS row_type, unit_id, code, CAST(payments AS BIGINT) AS payments,
       CAST(value AS DECIMAL(18,2)) AS value, CAST(settled AS BIGINT) AS settled, CAST(NULL AS BIGINT) AS units
FROM rows
UNION ALL
SELECT d.id, 'total', CAST(NULL AS BIGINT), d.code,
       CAST(coalesce(sum(r.payments), 0) AS BIGINT), CAST(coalesce(sum(r.value), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(r.settled), 0) AS BIGINT), CAST(count(r.unit_id) AS BIGINT)
FROM district d LEFT JOIN rows r ON r.district_id = d.id
GROUP BY d.id, d.code

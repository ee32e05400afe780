WITH head AS (
  SELECT id, code, row_number() OVER (ORDER BY lower(code), id) AS rk FROM unit
), v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
)
SELECT CAST(h.rk AS INTEGER) AS rank, h.id AS unit_id, h.code,
       CAST(count(v.id) AS BIGINT) AS payments,
       CAST(coalesce(sum(v.value), 0) AS DECIMAL(18,2)) AS value,
       CAST(count(v.id) FILTER (WHERE v.paid >= v.value) AS BIGINT) AS settled,
       CAST(count(v.id) FILTER (WHERE v.paid < v.value) AS BIGINT) AS unsettled
FROM head h LEFT JOIN v ON v.unit_id = h.id
WHERE h.rk <= 10
GROUP BY h.rk, h.id, h.code

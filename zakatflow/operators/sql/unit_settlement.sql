WITH v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
), per AS (
  SELECT unit_id, count(*) AS payments, coalesce(sum(value), 0) AS value,
         count(*) FILTER (WHERE paid >= value) AS settled,
         count(*) FILTER (WHERE paid < value) AS unsettled
  FROM v GROUP BY unit_id
)
SELECT u.id AS unit_id, u.code, u.district_id, d.code AS district_code,
       CAST(row_number() OVER (ORDER BY lower(u.code), u.id) AS INTEGER) AS sort_order,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.value, 0) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(p.settled, 0) AS BIGINT) AS settled,
       CAST(coalesce(p.unsettled, 0) AS BIGINT) AS unsettled
FROM unit u LEFT JOIN district d ON d.id = u.district_id LEFT JOIN per p ON p.unit_id = u.id

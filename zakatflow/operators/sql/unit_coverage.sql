WITH per AS (
  SELECT u.id, (SELECT count(*) FROM payment p WHERE p.unit_id = u.id) AS payments FROM unit u
)
SELECT CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE payments > 0) AS BIGINT) AS units_with_payments,
       CAST(CASE WHEN count(*) = 0 THEN 0
                 ELSE floor((2 * coalesce(sum(payments), 0) + count(*)) / (2 * count(*))) END AS BIGINT) AS mean_payments,
       coalesce(sum(payments), 0) > 0 AS started
FROM per

WITH k AS (
  SELECT y.id, y.name, y.payment_id, p.unit_id, nullif(trim(regexp_replace(strip_accents(lower(y.name)), '[\s\x0B\x{0085}\p{Z}]+', ' ', 'g')), '') AS a, nullif(trim(regexp_replace(strip_accents(lower(y.lineage)), '[\s\x0B\x{0085}\p{Z}]+', ' ', 'g')), '') AS b, nullif(trim(regexp_replace(strip_accents(lower(y.parent_name)), '[\s\x0B\x{0085}\p{Z}]+', ' ', 'g')), '') AS c
  FROM payer y JOIN payment p ON p.id = y.payment_id
)
SELECT min(id) AS first_payer_id, arg_min(name, id) AS name, count(DISTINCT payment_id) AS payments, count(DISTINCT unit_id) AS units,
  min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id
FROM k WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
GROUP BY a, b, c HAVING count(DISTINCT payment_id) > 1

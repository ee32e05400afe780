WITH d AS (
  SELECT recipient_id, sum(amount) FILTER (kind = 'rice') AS rice, sum(amount) FILTER (kind = 'cash') AS cash
  FROM disbursement WHERE status != 'cancelled' GROUP BY 1
), r AS (SELECT id, unit_id, nullif(trim(regexp_replace(strip_accents(lower(name)), '[\s\x0B\x{0085}\p{Z}]+', ' ', 'g')), '') AS person FROM recipient)
SELECT min(r.id) AS first_id, r.unit_id, count(*) AS registrations, string_agg(r.id, ',' ORDER BY r.id) AS recipient_ids,
  count(d.recipient_id) AS served, CAST(coalesce(sum(d.rice), 0) AS DECIMAL(18, 2)) AS rice, CAST(coalesce(sum(d.cash), 0) AS DECIMAL(18, 2)) AS cash
FROM r LEFT JOIN d ON d.recipient_id = r.id
WHERE r.unit_id IS NOT NULL AND r.person IS NOT NULL
GROUP BY r.unit_id, r.person HAVING count(*) > 1

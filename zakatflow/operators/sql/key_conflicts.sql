WITH keyed AS (
  SELECT 'unit' AS table_name, id, strip_accents(lower(rtrim(code))) AS k, lower(rtrim(code)) AS key_value FROM unit
  UNION ALL
  SELECT 'district', id, strip_accents(lower(rtrim(code))), lower(rtrim(code)) FROM district
  UNION ALL
  SELECT 'staff', id, p, p FROM (
    SELECT id, CASE WHEN d = '' OR d LIKE '0%' OR d LIKE '62%' THEN d ELSE '0' || d END AS p
    FROM (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM staff))
), g AS (SELECT table_name, k, min(id) AS first_id FROM keyed GROUP BY table_name, k)
SELECT keyed.table_name, keyed.id, keyed.key_value, g.first_id
FROM keyed JOIN g ON g.table_name = keyed.table_name AND g.k = keyed.k
WHERE keyed.id <> g.first_id

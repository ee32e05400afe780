WITH c AS (
  SELECT 'unit' AS table_name, id, code, 'RT' AS prefix FROM unit
  UNION ALL SELECT 'district', id, code, 'RW' FROM district
), n AS (
  SELECT *, trim(code) AS t, regexp_replace(trim(code), '^0+', '') AS s FROM c
)
SELECT table_name, id, code,
       CASE WHEN regexp_matches(t, '^[0-9]+$') THEN prefix || ' ' || CASE WHEN length(s) < 2 THEN lpad(s, 2, '0') ELSE s END ELSE code END AS normalized,
       (CASE WHEN regexp_matches(t, '^[0-9]+$') THEN prefix || ' ' || CASE WHEN length(s) < 2 THEN lpad(s, 2, '0') ELSE s END ELSE code END) IS DISTINCT FROM code AS changed
FROM n

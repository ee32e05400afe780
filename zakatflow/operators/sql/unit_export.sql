WITH u AS (
  SELECT id, head, CASE WHEN upper(trim(code)) LIKE 'RT%' THEN trim(code) ELSE 'RT ' || trim(code) END AS title,
         row_number() OVER (ORDER BY lower(code), id) AS position
  FROM unit
), b AS (
  SELECT *, substr(regexp_replace(title, '[\\/?*\[\]:]', '_', 'g'), 1, 31) AS base FROM u
), r AS (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY position) AS rep FROM b
)
SELECT r.id AS unit_id,
       CASE WHEN rep = 1 THEN base ELSE substr(base, 1, 28) || '(' || CAST(rep - 1 AS VARCHAR) || ')' END AS label,
       title, head,
       CAST((SELECT count(*) FROM payment p WHERE p.unit_id = r.id) AS BIGINT) AS rows
FROM r

WITH std(pos, name, kind) AS (VALUES (1, 'Beras Standar', 'rice'), (2, 'Uang Standar', 'cash')),
present AS (SELECT DISTINCT s.kind FROM tariff t JOIN std s ON strip_accents(lower(rtrim(t.name))) = lower(s.name)),
missing AS (SELECT s.*, row_number() OVER (ORDER BY pos) AS rk FROM std s WHERE s.kind NOT IN (SELECT kind FROM present)),
added AS (SELECT (SELECT coalesce(max(id), 0) FROM tariff) + rk AS id, name, kind FROM missing),
allt AS (
  SELECT t.id, s.kind FROM tariff t JOIN std s ON strip_accents(lower(rtrim(t.name))) = lower(s.name)
  UNION ALL SELECT id, kind FROM added
),
chosen AS (SELECT kind, min(id) AS std_id FROM allt GROUP BY kind)
SELECT p.id AS payment_id, p.kind, c.std_id AS tariff_id, coalesce(c.std_id IN (SELECT id FROM added), false) AS tariff_added
FROM payment p LEFT JOIN chosen c ON c.kind = p.kind
WHERE p.tariff_id IS NULL

WITH d AS (SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM staff),
n AS (SELECT *, CASE WHEN digits = '' OR digits LIKE '0%' OR digits LIKE '62%' THEN digits ELSE '0' || digits END AS normalized FROM d)
SELECT id AS staff_id, phone, normalized, length(normalized) BETWEEN 10 AND 15 AS valid FROM n

WITH r0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM donation_request),
r AS (SELECT * EXCLUDE (dup) FROM r0 WHERE dup = 1),
j AS (
  SELECT r.*, p.id AS p_id, p.change_due,
         EXISTS (SELECT 1 FROM donation d WHERE d.payment_id = r.payment_id) AS has_don
  FROM r LEFT JOIN payment p ON p.id = r.payment_id AND p.unit_id = r.unit_id
), f AS (
  SELECT payment_id, min(seq) AS f_seq FROM j WHERE p_id IS NOT NULL AND NOT has_don AND change_due > 0 GROUP BY payment_id
), o AS (
  SELECT j.*, CASE WHEN p_id IS NULL THEN 'not_in_unit'
                   WHEN has_don OR (f.f_seq IS NOT NULL AND j.seq > f.f_seq) THEN 'already_donated'
                   WHEN change_due IS NULL OR change_due <= 0 THEN 'no_change'
                   ELSE 'donated' END AS outcome
  FROM j LEFT JOIN f ON f.payment_id = j.payment_id
)
SELECT seq, payment_id, outcome,
       CAST(CASE WHEN outcome = 'donated' THEN change_due END AS DECIMAL(18,2)) AS amount,
       CASE WHEN outcome = 'donated' THEN coalesce(nullif(regexp_replace(note, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), ''), 'Kembalian dari zakat fitrah') END AS note
FROM o


WITH RECURSIVE r0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM disbursement_request WHERE action = 'create'),
r AS (SELECT * EXCLUDE (dup), lower(regexp_replace(kind, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS kv, CASE WHEN regexp_matches(amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS av FROM r0 WHERE dup = 1),
v AS (
  SELECT r.*, CASE
    WHEN recipient_id IS NULL OR (kind IS NULL OR regexp_replace(kind, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (amount IS NULL OR regexp_replace(amount, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
    WHEN kv NOT IN ('rice', 'cash') THEN 'bad_kind'
    WHEN av IS NULL OR av <= 0 THEN 'bad_amount'
    WHEN rc.id IS NULL THEN 'unknown_recipient'
    WHEN NOT (proof_path IS NULL OR (regexp_matches(lower(regexp_extract(proof_path, '\.([^./\\]*)$', 1)), 'jpeg|jpg|png|gif') AND coalesce(regexp_matches(proof_mime, 'jpeg|jpg|png|gif'), false) AND coalesce(proof_bytes <= 5242880, true))) THEN 'bad_proof' END AS reason
  FROM r LEFT JOIN recipient rc ON rc.id = r.recipient_id
),
stock AS (
  SELECT k.kind,
    coalesce((SELECT sum(CASE WHEN k.kind = 'rice' THEN rice_kg ELSE cash_due END) FROM payment p WHERE p.kind = k.kind), 0) AS collected,
    coalesce((SELECT sum(amount) FROM disbursement d WHERE d.kind = k.kind AND d.status IS DISTINCT FROM 'cancelled'), 0) AS disbursed
  FROM (VALUES ('rice'), ('cash')) k(kind)
),
q AS (SELECT seq, kv AS kind, av AS amount, row_number() OVER (PARTITION BY kv ORDER BY seq) AS rn FROM v WHERE reason IS NULL),
walk(kind, rn, seq, accepted, available, balance) AS (
  SELECT kind, 0::BIGINT, NULL::BIGINT, NULL::BOOLEAN, NULL::DECIMAL(18,2), CAST(collected - disbursed AS DECIMAL(18,2)) FROM stock
  UNION ALL
  SELECT q.kind, q.rn, q.seq, q.amount <= w.balance, w.balance,
         CAST(CASE WHEN q.amount <= w.balance THEN w.balance - q.amount ELSE w.balance END AS DECIMAL(18,2))
  FROM walk w JOIN q ON q.kind = w.kind AND q.rn = w.rn + 1
),
decided AS (SELECT * FROM walk WHERE rn > 0)
SELECT v.seq,
       CASE WHEN v.reason IS NOT NULL THEN v.reason WHEN d.accepted THEN 'accepted' ELSE 'insufficient_stock' END AS outcome,
       CASE WHEN v.reason IS NULL THEN v.kv END AS kind,
       CAST(CASE WHEN v.reason IS NULL THEN v.av END AS DECIMAL(18,2)) AS amount,
       CAST(CASE WHEN v.reason IS NULL THEN d.available END AS DECIMAL(18,2)) AS available,
       CASE WHEN v.reason IS NULL THEN (CASE WHEN v.kv = 'cash' THEN v.av < 1000 ELSE v.av < 0.1 END) ELSE false END AS below_minimum
FROM v LEFT JOIN decided d ON d.seq = v.seq

WITH r0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM disbursement_request WHERE action = 'status'),
r AS (SELECT * EXCLUDE (dup), lower(regexp_replace(status, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS sv FROM r0 WHERE dup = 1),
v AS (
  SELECT r.*, d.status AS stored_status, CASE
    WHEN r.id IS NULL OR (r.status IS NULL OR regexp_replace(r.status, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
    WHEN d.id IS NULL THEN 'unknown_disbursement'
    WHEN sv NOT IN ('pending', 'dispatched', 'received', 'cancelled') THEN 'bad_status' END AS reason
  FROM r LEFT JOIN disbursement d ON d.id = r.id
),
acc AS (
  SELECT seq, id, coalesce(lag(sv) OVER (PARTITION BY id ORDER BY seq), stored_status) AS previous_status,
         sv, max(seq) OVER (PARTITION BY id) AS last_seq
  FROM v WHERE reason IS NULL
)
SELECT v.seq, v.id AS disbursement_id, coalesce(v.reason, 'accepted') AS outcome, a.previous_status, v.sv AS status,
       CASE WHEN v.reason IS NULL THEN NOT (
            (a.previous_status = 'pending')
         OR (a.previous_status = 'dispatched' AND v.sv IN ('dispatched', 'received', 'cancelled'))
         OR (a.previous_status = 'received' AND v.sv = 'received')
         OR (a.previous_status = 'cancelled' AND v.sv = 'cancelled')) END AS illegal_move,
       CASE WHEN v.reason IS NULL THEN v.seq = a.last_seq END AS final
FROM v LEFT JOIN acc a ON a.seq = v.seq

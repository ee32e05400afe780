
WITH s0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM payment_submission WHERE id IS NOT NULL),
s AS (SELECT * EXCLUDE (dup) FROM s0 WHERE dup = 1),
v AS (
  SELECT s.*,
         CASE WHEN s.paid IS NULL THEN NULL
              WHEN regexp_replace(s.paid, '[^0-9]', '', 'g') = '' THEN 0
              ELSE TRY_CAST(regexp_replace(s.paid, '[^0-9]', '', 'g') AS DECIMAL(18,2)) END AS pv,
         t.id AS t_id, t.price AS t_price, t.kg AS t_kg, u.id AS u_id, st.id AS st_id
  FROM s LEFT JOIN tariff t ON t.id = s.tariff_id LEFT JOIN unit u ON u.id = s.unit_id
  LEFT JOIN staff st ON st.id = s.staff_id
),
r AS (
  SELECT *,
    CASE WHEN unit_id IS NULL OR tariff_id IS NULL OR headcount IS NULL OR staff_id IS NULL OR pv IS NULL THEN 'missing_field'
         WHEN payers IS NULL OR len(payers) = 0 THEN 'no_payer'
         WHEN list_bool_or(list_transform(payers, lambda p: p.name IS NULL OR regexp_replace(p.name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '')) THEN 'blank_payer_name'
         WHEN headcount <= 0 OR pv <= 0 THEN 'not_positive'
         WHEN t_id IS NULL THEN 'unknown_tariff'
         WHEN u_id IS NULL THEN 'unknown_unit'
         WHEN st_id IS NULL THEN 'unknown_staff'
         WHEN coalesce(length(note), 0) > 255 OR coalesce(list_bool_or(list_transform(payers, lambda p: length(regexp_replace(p.name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) > 100)), false) THEN 'too_long'
    END AS reason
  FROM v
),
q AS (
  SELECT *, reason IS NULL AS ok, CASE WHEN t_kg > 0 THEN 'rice' ELSE 'cash' END AS k, headcount * t_price AS due FROM r
),
priced AS (
  SELECT *,
    CASE WHEN ok THEN k END AS kind_p,
    CAST(CASE WHEN ok AND k = 'rice' THEN headcount * t_kg END AS DECIMAL(18,2)) AS rice_kg_p,
    CAST(CASE WHEN ok AND k = 'cash' THEN due END AS DECIMAL(18,2)) AS cash_due_p,
    CAST(CASE WHEN ok THEN pv END AS DECIMAL(18,2)) AS paid_p,
    CAST(CASE WHEN ok THEN greatest(pv - due, 0) END AS DECIMAL(18,2)) AS change_p
  FROM q
)
, e AS (
  SELECT p2.*, pay.id AS pid,
         CASE WHEN pay.id IS NULL THEN 'unknown_payment' ELSE p2.reason END AS reason2
  FROM priced p2 LEFT JOIN payment pay ON pay.id = p2.id
), man AS (
  SELECT payment_id, sum(amount) AS manual FROM donation WHERE origin IS DISTINCT FROM 'auto' GROUP BY payment_id
), lastseq AS (
  SELECT id, max(seq) AS last_seq FROM e WHERE reason2 IS NULL GROUP BY id
)
SELECT e.seq, e.id AS payment_id, CASE WHEN e.reason2 IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       e.reason2 AS reason,
       CASE WHEN e.reason2 IS NULL THEN e.kind_p END AS kind,
       CASE WHEN e.reason2 IS NULL THEN e.rice_kg_p END AS rice_kg,
       CASE WHEN e.reason2 IS NULL THEN e.cash_due_p END AS cash_due,
       CASE WHEN e.reason2 IS NULL THEN e.paid_p END AS paid,
       CASE WHEN e.reason2 IS NULL THEN e.change_p END AS change_due,
       CASE WHEN e.reason2 IS NULL THEN e.seq = l.last_seq END AS final,
       CAST(CASE WHEN e.reason2 IS NULL AND e.change_p - coalesce(m.manual, 0) > 0
                 THEN e.change_p - coalesce(m.manual, 0) END AS DECIMAL(18,2)) AS auto_amount
FROM e LEFT JOIN lastseq l ON l.id = e.id LEFT JOIN man m ON m.payment_id = e.id

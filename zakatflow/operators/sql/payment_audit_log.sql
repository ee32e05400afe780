
WITH s0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM payment_submission WHERE true),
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
  SELECT p2.*, pay.id AS pid, pay.name AS s_name, pay.staff_id AS s_staff, pay.headcount AS s_headcount,
         pay.kind AS s_kind, pay.paid AS s_paid
  FROM priced p2 LEFT JOIN payment pay ON pay.id = p2.id
), acc AS (
  SELECT * FROM e WHERE ok AND (id IS NULL OR pid IS NOT NULL)
), upd AS (
  SELECT *, lag(headcount) OVER w AS p_headcount, lag(kind_p) OVER w AS p_kind, lag(paid_p) OVER w AS p_paid,
         row_number() OVER w AS pos
  FROM acc WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, (SELECT coalesce(max(id), 0) FROM payment) + seq AS payment_id, 'INSERT' AS action,
       CAST(NULL AS VARCHAR) AS old_data,
       '{"name":null,"headcount":' || CAST(headcount AS VARCHAR) || ',"kind":"' || kind_p || '","paid":' || CAST(paid_p AS VARCHAR) || '}' AS new_data,
       staff_id
FROM acc WHERE id IS NULL
UNION ALL
SELECT seq, id, 'UPDATE',
       '{"name":' || coalesce(to_json(s_name)::VARCHAR, 'null')
         || ',"headcount":' || coalesce(CAST(CASE WHEN pos = 1 THEN s_headcount ELSE p_headcount END AS VARCHAR), 'null')
         || ',"kind":' || coalesce('"' || CASE WHEN pos = 1 THEN s_kind ELSE p_kind END || '"', 'null')
         || ',"paid":' || coalesce(CAST(CAST(CASE WHEN pos = 1 THEN s_paid ELSE p_paid END AS DECIMAL(18,2)) AS VARCHAR), 'null') || '}',
       '{"name":' || coalesce(to_json(s_name)::VARCHAR, 'null') || ',"headcount":' || CAST(headcount AS VARCHAR)
         || ',"kind":"' || kind_p || '","paid":' || CAST(paid_p AS VARCHAR) || '}',
       s_staff
FROM upd

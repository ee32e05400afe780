WITH r0 AS (SELECT *, CASE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) WHEN 'ibnu_sabil' THEN 'ibnusabil' WHEN 'gharimin' THEN 'gharim' ELSE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END AS c0 FROM recipient),
r AS (SELECT *, CASE WHEN c0 IN ('fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab') THEN c0 WHEN c0 IS NOT NULL THEN '' END AS cat FROM r0),
per AS (
  SELECT recipient_id, count(*) AS n,
         sum(amount) FILTER (WHERE kind = 'rice' AND status IS DISTINCT FROM 'cancelled') AS rice,
         sum(amount) FILTER (WHERE kind = 'cash' AND status IS DISTINCT FROM 'cancelled') AS cash,
         arg_max(status, (created_at, id)) AS latest_status,
         max(created_at) AS last_at
  FROM disbursement GROUP BY recipient_id
)
SELECT r.id AS recipient_id, r.name, r.cat AS category, u.code AS unit_code,
       CAST(coalesce(per.n, 0) AS BIGINT) AS count,
       CAST(coalesce(per.rice, 0) AS DECIMAL(18,2)) AS rice,
       CAST(coalesce(per.cash, 0) AS DECIMAL(18,2)) AS cash,
       per.latest_status, per.last_at
FROM r LEFT JOIN unit u ON u.id = r.unit_id LEFT JOIN per ON per.recipient_id = r.id

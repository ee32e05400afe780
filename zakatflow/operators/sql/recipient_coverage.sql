WITH r0 AS (SELECT *, CASE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) WHEN 'ibnu_sabil' THEN 'ibnusabil' WHEN 'gharimin' THEN 'gharim' ELSE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END AS c0 FROM recipient),
r AS (
  SELECT r0.id, u.id AS unit_id,
         CASE WHEN c0 IN ('fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab') THEN c0 WHEN c0 IS NOT NULL THEN '' END AS category,
         EXISTS (SELECT 1 FROM disbursement d WHERE d.recipient_id = r0.id AND d.status IS DISTINCT FROM 'cancelled') AS served
  FROM r0 LEFT JOIN unit u ON u.id = r0.unit_id
), g AS (
  SELECT unit_id, category, count(*) AS recipients, count(*) FILTER (WHERE served) AS served FROM r GROUP BY unit_id, category
)
SELECT unit_id, category, CAST(recipients AS BIGINT) AS recipients, CAST(served AS BIGINT) AS served,
       CAST(floor((served * 2000 + recipients) / (2 * recipients)) / 10 AS DECIMAL(4,1)) AS share
FROM g

WITH r0 AS (SELECT id, CASE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) WHEN 'ibnu_sabil' THEN 'ibnusabil' WHEN 'gharimin' THEN 'gharim' ELSE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END AS c0 FROM recipient),
r AS (SELECT id, CASE WHEN c0 IN ('fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab') THEN c0 WHEN c0 IS NOT NULL THEN '' END AS category FROM r0)
SELECT category, CAST(count(*) AS BIGINT) AS count FROM r GROUP BY category
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM r

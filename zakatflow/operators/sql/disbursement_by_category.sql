WITH r0 AS (SELECT id, CASE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) WHEN 'ibnu_sabil' THEN 'ibnusabil' WHEN 'gharimin' THEN 'gharim' ELSE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END AS c0 FROM recipient),
r AS (SELECT id, CASE WHEN c0 IN ('fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab') THEN c0 WHEN c0 IS NOT NULL THEN '' END AS category FROM r0),
live AS (SELECT * FROM disbursement WHERE status IS DISTINCT FROM 'cancelled')
SELECT r.category,
       CAST(coalesce(list_position(['fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab'], r.category), 0) AS INTEGER) AS sort_order,
       CAST(count(d.id) AS BIGINT) AS count,
       CAST(coalesce(sum(d.amount) FILTER (WHERE d.kind = 'rice'), 0) AS DECIMAL(18,2)) AS rice,
       CAST(coalesce(sum(d.amount) FILTER (WHERE d.kind = 'cash'), 0) AS DECIMAL(18,2)) AS cash,
       CAST(count(d.id) FILTER (WHERE d.status = 'received') AS BIGINT) AS received,
       CAST(count(d.id) FILTER (WHERE d.status = 'pending') AS BIGINT) AS pending
FROM r LEFT JOIN live d ON d.recipient_id = r.id
GROUP BY r.category

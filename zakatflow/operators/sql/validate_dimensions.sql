SELECT 'district' AS table_name, id, CASE
  WHEN (code IS NULL OR regexp_replace(code, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (head IS NULL OR regexp_replace(head, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
  WHEN coalesce(length(code), 0) > 10 OR coalesce(length(head), 0) > 100 OR coalesce(length(note), 0) > 100 THEN 'too_long' END AS reason
FROM district
UNION ALL
SELECT 'unit', id, CASE
  WHEN district_id IS NULL OR (code IS NULL OR regexp_replace(code, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (head IS NULL OR regexp_replace(head, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
  WHEN coalesce(length(code), 0) > 10 OR coalesce(length(head), 0) > 100 OR coalesce(length(note), 0) > 100 THEN 'too_long' END
FROM unit
UNION ALL
SELECT 'tariff', id, CASE
  WHEN (name IS NULL OR regexp_replace(name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
  WHEN price < 0 THEN 'bad_price'
  WHEN coalesce(length(name), 0) > 100 THEN 'too_long' END
FROM tariff
UNION ALL
SELECT 'recipient', id, CASE
  WHEN (name IS NULL OR regexp_replace(name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
  WHEN coalesce((CASE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) WHEN 'ibnu_sabil' THEN 'ibnusabil' WHEN 'gharimin' THEN 'gharim' ELSE lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END) NOT IN ('fakir','miskin','amil','mualaf','fisabilillah','gharim','ibnusabil','riqab'), true) THEN 'bad_category'
  WHEN coalesce(length(name), 0) > 100 THEN 'too_long' END
FROM recipient
UNION ALL
SELECT 'staff', id, CASE
  WHEN (name IS NULL OR regexp_replace(name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (phone IS NULL OR regexp_replace(phone, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (role IS NULL OR regexp_replace(role, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 'missing_field'
  WHEN role IS NULL OR role NOT IN ('admin', 'committee') THEN 'bad_role'
  WHEN coalesce(length(name), 0) > 100 OR coalesce(length(phone), 0) > 15 THEN 'too_long' END
FROM staff

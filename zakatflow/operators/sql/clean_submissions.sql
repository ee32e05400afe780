WITH s0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM payment_submission),
s AS (SELECT * EXCLUDE (dup) FROM s0 WHERE dup = 1)
SELECT seq, requested_at, id, unit_id, tariff_id, headcount,
       CASE WHEN paid IS NULL THEN NULL
            WHEN regexp_replace(paid, '[^0-9]', '', 'g') = '' THEN CAST(0 AS DECIMAL(18,2))
            ELSE TRY_CAST(regexp_replace(paid, '[^0-9]', '', 'g') AS DECIMAL(18,2)) END AS paid_value,
       CASE WHEN note IS NULL OR regexp_replace(note, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN NULL ELSE note END AS note,
       staff_id,
       list_transform(payers, lambda p: {'name': regexp_replace(p.name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'),
            'lineage': CASE WHEN p.lineage IS NULL OR regexp_replace(p.lineage, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN NULL ELSE regexp_replace(p.lineage, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') END,
            'parent_name': CASE WHEN p.parent_name IS NULL OR regexp_replace(p.parent_name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN NULL ELSE regexp_replace(p.parent_name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') END}) AS payers,
       CAST(len(payers) AS INTEGER) AS payer_count
FROM s

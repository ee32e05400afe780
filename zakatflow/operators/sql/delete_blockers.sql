SELECT 'district' AS table_name, d.id, CAST(count(u.id) AS BIGINT) AS blockers, count(u.id) > 0 AS blocked
FROM district d LEFT JOIN unit u ON u.district_id = d.id GROUP BY d.id
UNION ALL
SELECT 'unit', u.id, CAST(count(p.id) AS BIGINT), count(p.id) > 0 FROM unit u LEFT JOIN payment p ON p.unit_id = u.id GROUP BY u.id
UNION ALL
SELECT 'tariff', t.id, CAST(count(p.id) AS BIGINT), count(p.id) > 0 FROM tariff t LEFT JOIN payment p ON p.tariff_id = t.id GROUP BY t.id
UNION ALL
SELECT 'recipient', r.id, CAST(count(d.id) AS BIGINT), count(d.id) > 0 FROM recipient r LEFT JOIN disbursement d ON d.recipient_id = r.id GROUP BY r.id

SELECT d.id AS district_id, d.code, d.head,
       CAST(row_number() OVER (ORDER BY lower(d.code), d.id) AS INTEGER) AS sort_order,
       CAST((SELECT count(*) FROM unit u WHERE u.district_id = d.id) AS BIGINT) AS units,
       CAST((SELECT count(*) FROM payment p JOIN unit u ON p.unit_id = u.id WHERE u.district_id = d.id) AS BIGINT) AS payments
FROM district d

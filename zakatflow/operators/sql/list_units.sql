SELECT u.id AS unit_id, row_number() OVER (ORDER BY lower(u.code), u.id) AS rank, u.code, u.head, d.code AS district_code
FROM unit u LEFT JOIN district d ON d.id = u.district_id

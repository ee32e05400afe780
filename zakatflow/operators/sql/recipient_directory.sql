SELECT r.id AS recipient_id, row_number() OVER (ORDER BY r.created_at DESC, r.id DESC) AS rank,
       r.name, r.category, u.code AS unit_code
FROM recipient r LEFT JOIN unit u ON u.id = r.unit_id

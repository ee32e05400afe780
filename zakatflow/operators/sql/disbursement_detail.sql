SELECT d.id AS disbursement_id, d.recipient_id, r.name AS recipient_name, r.category, u.code AS unit_code,
       s.name AS staff_name, d.kind, d.amount, d.status, d.created_at
FROM disbursement d LEFT JOIN recipient r ON r.id = d.recipient_id
LEFT JOIN unit u ON u.id = r.unit_id LEFT JOIN staff s ON s.id = d.staff_id

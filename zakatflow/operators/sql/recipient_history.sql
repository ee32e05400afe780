SELECT d.id AS disbursement_id, d.recipient_id,
       row_number() OVER (PARTITION BY d.recipient_id ORDER BY d.created_at DESC, d.id DESC) AS rank,
       d.kind, d.amount, d.status, s.name AS staff_name, d.created_at
FROM disbursement d LEFT JOIN staff s ON s.id = d.staff_id
WHERE d.recipient_id IN (SELECT id FROM recipient)

SELECT d.id AS disbursement_id, d.created_at, r.name AS recipient_name, r.category, r.unit_id,
       s.name AS staff_name, d.kind, d.amount, d.status
FROM disbursement d LEFT JOIN recipient r ON r.id = d.recipient_id LEFT JOIN staff s ON s.id = d.staff_id

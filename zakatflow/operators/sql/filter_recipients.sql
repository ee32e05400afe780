SELECT id AS recipient_id, name, category, unit_id FROM recipient

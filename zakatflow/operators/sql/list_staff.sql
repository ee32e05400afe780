SELECT id AS staff_id, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank, name, phone, role, created_at, updated_at FROM staff

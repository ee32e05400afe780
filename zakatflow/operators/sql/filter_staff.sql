SELECT id AS staff_id, name, phone, role FROM staff

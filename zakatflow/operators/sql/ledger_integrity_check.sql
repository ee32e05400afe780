WITH checks(table_name, rule, violations) AS (
  SELECT 'district', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM district GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unit', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM unit GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'staff', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staff GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'tariff', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM tariff GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'payment', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM payment GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'payer', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM payer GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'donation', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM donation GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'recipient', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM recipient GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'disbursement', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM disbursement GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'district', 'null_required', (SELECT count(*) FROM district WHERE code IS NULL OR head IS NULL)
  UNION ALL SELECT 'unit', 'null_required', (SELECT count(*) FROM unit WHERE code IS NULL OR head IS NULL)
  UNION ALL SELECT 'staff', 'null_required', (SELECT count(*) FROM staff WHERE name IS NULL OR phone IS NULL OR role IS NULL)
  UNION ALL SELECT 'tariff', 'null_required', (SELECT count(*) FROM tariff WHERE name IS NULL OR price IS NULL OR kg IS NULL)
  UNION ALL SELECT 'payment', 'null_required', (SELECT count(*) FROM payment WHERE unit_id IS NULL OR headcount IS NULL OR kind IS NULL OR staff_id IS NULL)
  UNION ALL SELECT 'payer', 'null_required', (SELECT count(*) FROM payer WHERE payment_id IS NULL OR name IS NULL)
  UNION ALL SELECT 'donation', 'null_required', (SELECT count(*) FROM donation WHERE payment_id IS NULL OR amount IS NULL)
  UNION ALL SELECT 'recipient', 'null_required', (SELECT count(*) FROM recipient WHERE name IS NULL OR category IS NULL)
  UNION ALL SELECT 'disbursement', 'null_required', (SELECT count(*) FROM disbursement WHERE recipient_id IS NULL OR kind IS NULL OR amount IS NULL OR status IS NULL OR staff_id IS NULL)
  UNION ALL SELECT 'unit', 'orphan', (SELECT count(*) FROM unit c WHERE c.district_id IS NOT NULL AND c.district_id NOT IN (SELECT id FROM district WHERE id IS NOT NULL))
  UNION ALL SELECT 'payment', 'orphan', (SELECT count(*) FROM payment c WHERE
        (c.unit_id IS NOT NULL AND c.unit_id NOT IN (SELECT id FROM unit WHERE id IS NOT NULL))
     OR (c.staff_id IS NOT NULL AND c.staff_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL))
     OR (c.tariff_id IS NOT NULL AND c.tariff_id NOT IN (SELECT id FROM tariff WHERE id IS NOT NULL)))
  UNION ALL SELECT 'payer', 'orphan', (SELECT count(*) FROM payer c WHERE c.payment_id IS NOT NULL AND c.payment_id NOT IN (SELECT id FROM payment WHERE id IS NOT NULL))
  UNION ALL SELECT 'donation', 'orphan', (SELECT count(*) FROM donation c WHERE c.payment_id IS NOT NULL AND c.payment_id NOT IN (SELECT id FROM payment WHERE id IS NOT NULL))
  UNION ALL SELECT 'recipient', 'orphan', (SELECT count(*) FROM recipient c WHERE c.unit_id IS NOT NULL AND c.unit_id NOT IN (SELECT id FROM unit WHERE id IS NOT NULL))
  UNION ALL SELECT 'disbursement', 'orphan', (SELECT count(*) FROM disbursement c WHERE
        (c.recipient_id IS NOT NULL AND c.recipient_id NOT IN (SELECT id FROM recipient WHERE id IS NOT NULL))
     OR (c.staff_id IS NOT NULL AND c.staff_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)))
  UNION ALL SELECT 'staff', 'bad_value', (SELECT count(*) FROM staff WHERE role IS NULL OR role NOT IN ('admin', 'committee'))
  UNION ALL SELECT 'payment', 'bad_value', (SELECT count(*) FROM payment WHERE kind IS NULL OR kind NOT IN ('rice', 'cash'))
  UNION ALL SELECT 'disbursement', 'bad_value', (SELECT count(*) FROM disbursement WHERE kind IS NULL OR kind NOT IN ('rice', 'cash') OR status IS NULL OR status NOT IN ('pending', 'dispatched', 'received', 'cancelled'))
  UNION ALL SELECT 'recipient', 'bad_value', (SELECT count(*) FROM recipient WHERE category IS NULL OR category NOT IN ('fakir', 'miskin', 'amil', 'mualaf', 'fisabilillah', 'gharim', 'ibnusabil'))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM checks

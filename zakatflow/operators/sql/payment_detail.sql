WITH e AS (
  SELECT payment_id, list({'id': id, 'name': name, 'lineage': lineage, 'parent_name': parent_name} ORDER BY id, name, lineage, parent_name) AS payers
  FROM payer GROUP BY payment_id
)
SELECT p.id AS payment_id, u.code AS unit_code, s.name AS staff_name, p.headcount, p.kind, p.rice_kg,
       p.cash_due, p.paid, p.change_due, coalesce(e.payers, []) AS payers
FROM payment p LEFT JOIN unit u ON u.id = p.unit_id LEFT JOIN staff s ON s.id = p.staff_id
LEFT JOIN e ON e.payment_id = p.id

WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id),
dn AS (SELECT payment_id, max(id) AS last_donation_id FROM donation GROUP BY payment_id)
SELECT p.id AS payment_id, p.unit_id,
       CAST(row_number() OVER (PARTITION BY p.unit_id ORDER BY p.created_at DESC, p.id DESC) AS INTEGER) AS rank_in_unit,
       p.created_at, s.name AS staff_name, n.payer_names, CAST(coalesce(n.payer_count, 0) AS BIGINT) AS payer_count,
       dn.last_donation_id
FROM payment p LEFT JOIN staff s ON s.id = p.staff_id LEFT JOIN n ON n.payment_id = p.id
LEFT JOIN dn ON dn.payment_id = p.id

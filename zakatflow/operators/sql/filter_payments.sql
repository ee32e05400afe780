WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id)
SELECT p.id AS payment_id, p.unit_id, p.created_at, n.payer_names, p.headcount, p.kind, p.paid
FROM payment p LEFT JOIN n ON n.payment_id = p.id

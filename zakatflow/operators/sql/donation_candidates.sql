WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id)
SELECT p.id AS payment_id, p.unit_id, p.change_due, n.payer_names
FROM payment p LEFT JOIN n ON n.payment_id = p.id
WHERE p.change_due > 0 AND p.id NOT IN (SELECT payment_id FROM donation WHERE payment_id IS NOT NULL)

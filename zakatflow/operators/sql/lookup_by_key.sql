WITH k AS (SELECT DISTINCT payment_id FROM donation_request WHERE payment_id IS NOT NULL)
SELECT k.payment_id, p.id IS NOT NULL AS found, p.unit_id, p.kind, p.change_due
FROM k LEFT JOIN payment p ON p.id = k.payment_id

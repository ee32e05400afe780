WITH s AS (SELECT payment_id, sum(amount) AS covered FROM donation GROUP BY payment_id)
SELECT p.id AS payment_id, p.change_due, CAST(coalesce(s.covered, 0) AS DECIMAL(18,2)) AS covered,
       CAST(CASE WHEN p.change_due - coalesce(s.covered, 0) > 0 THEN p.change_due - coalesce(s.covered, 0) END AS DECIMAL(18,2)) AS donation_amount
FROM payment p LEFT JOIN s ON s.payment_id = p.id
WHERE p.change_due > 0

WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id)
SELECT d.id AS donation_id, row_number() OVER (ORDER BY d.created_at DESC, d.id DESC) AS rank, d.payment_id,
       CAST(coalesce(d.amount, 0) AS DECIMAL(18,2)) AS amount, d.origin, n.payer_names, u.code AS unit_code, p.headcount
FROM donation d LEFT JOIN payment p ON p.id = d.payment_id LEFT JOIN unit u ON u.id = p.unit_id
LEFT JOIN n ON n.payment_id = d.payment_id

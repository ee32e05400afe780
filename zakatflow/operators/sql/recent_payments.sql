WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id),
top AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rk FROM payment),
v AS (SELECT *, CAST(CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS DECIMAL(18,2)) AS value FROM top WHERE rk <= 5)
SELECT CAST(v.rk AS INTEGER) AS rank, v.id AS payment_id, v.created_at, u.code AS unit_code, n.payer_names, v.value,
       CASE WHEN v.paid >= v.value THEN 'settled' ELSE 'unsettled' END AS settlement
FROM v LEFT JOIN unit u ON u.id = v.unit_id LEFT JOIN n ON n.payment_id = v.id

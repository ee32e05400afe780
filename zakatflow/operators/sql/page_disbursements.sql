WITH o AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM disbursement),
t AS (SELECT count(*) AS total FROM disbursement)
SELECT CAST(o.position AS BIGINT) AS position, o.id AS disbursement_id, r.name AS recipient_name, s.name AS staff_name,
       o.kind, o.amount, o.status, CAST(t.total AS BIGINT) AS total, CAST(ceil(t.total / 20) AS BIGINT) AS pages
FROM o CROSS JOIN t LEFT JOIN recipient r ON r.id = o.recipient_id LEFT JOIN staff s ON s.id = o.staff_id
WHERE o.position BETWEEN 1 AND 20

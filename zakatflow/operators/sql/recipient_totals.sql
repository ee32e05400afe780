SELECT r.id AS recipient_id,
       CAST(count(d.id) AS BIGINT) AS count,
       CAST(coalesce(sum(d.amount) FILTER (WHERE d.kind = 'rice' AND d.status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(18,2)) AS rice,
       CAST(coalesce(sum(d.amount) FILTER (WHERE d.kind = 'cash' AND d.status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(18,2)) AS cash
FROM recipient r LEFT JOIN disbursement d ON d.recipient_id = r.id
GROUP BY r.id

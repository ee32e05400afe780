SELECT CAST(count(*) AS BIGINT) AS count,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'rice' AND status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(18,2)) AS rice,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'cash' AND status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(18,2)) AS cash,
       CAST(count(DISTINCT recipient_id) AS BIGINT) AS recipients
FROM disbursement

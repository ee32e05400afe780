SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS count,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'rice'), 0) AS DECIMAL(18,2)) AS rice,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'cash'), 0) AS DECIMAL(18,2)) AS cash
FROM disbursement WHERE status IS DISTINCT FROM 'cancelled'
GROUP BY 1

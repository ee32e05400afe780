SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'rice'), 0) AS DECIMAL(18,2)) AS rice_total,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'cash'), 0) AS DECIMAL(18,2)) AS cash_total,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE status = 'dispatched') AS BIGINT) AS dispatched,
       CAST(count(*) FILTER (WHERE status = 'received') AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled
FROM disbursement

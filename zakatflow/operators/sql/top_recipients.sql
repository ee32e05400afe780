WITH per AS (
  SELECT recipient_id, count(*) AS n,
         coalesce(sum(amount) FILTER (WHERE kind = 'rice'), 0) AS rice,
         coalesce(sum(amount) FILTER (WHERE kind = 'cash'), 0) AS cash
  FROM disbursement WHERE status IS DISTINCT FROM 'cancelled' GROUP BY recipient_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY n DESC, cash DESC, rice DESC, recipient_id) AS rk FROM per
)
SELECT CAST(rk AS INTEGER) AS rank, k.recipient_id, r.name, CAST(n AS BIGINT) AS count,
       CAST(rice AS DECIMAL(18,2)) AS rice, CAST(cash AS DECIMAL(18,2)) AS cash
FROM ranked k LEFT JOIN recipient r ON r.id = k.recipient_id
WHERE rk <= 10

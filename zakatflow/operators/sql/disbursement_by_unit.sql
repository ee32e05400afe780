WITH live AS (
  SELECT recipient_id, count(*) AS n,
         sum(amount) FILTER (WHERE kind = 'rice') AS rice, sum(amount) FILTER (WHERE kind = 'cash') AS cash
  FROM disbursement WHERE status IS DISTINCT FROM 'cancelled' GROUP BY recipient_id
), g AS (
  SELECT u.id AS unit_id, coalesce(any_value(u.code), 'Tidak Ada RT') AS unit_code,
         coalesce(sum(l.n), 0) AS n, coalesce(sum(l.rice), 0) AS rice, coalesce(sum(l.cash), 0) AS cash
  FROM recipient r LEFT JOIN unit u ON u.id = r.unit_id LEFT JOIN live l ON l.recipient_id = r.id
  GROUP BY u.id
)
SELECT unit_id, unit_code,
       CAST(row_number() OVER (ORDER BY unit_id IS NOT NULL, unit_code, unit_id) AS INTEGER) AS sort_order,
       CAST(n AS BIGINT) AS count, CAST(rice AS DECIMAL(18,2)) AS rice, CAST(cash AS DECIMAL(18,2)) AS cash
FROM g

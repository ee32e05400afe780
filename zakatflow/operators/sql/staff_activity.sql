WITH p AS (
  SELECT staff_id, count(*) AS payments, sum(headcount) AS headcount,
         sum(rice_kg) FILTER (WHERE kind = 'rice') AS rice, sum(paid) FILTER (WHERE kind = 'cash') AS cash
  FROM payment GROUP BY staff_id
), d AS (
  SELECT staff_id, count(*) AS n, sum(amount) FILTER (WHERE kind = 'rice') AS rice_out,
         sum(amount) FILTER (WHERE kind = 'cash') AS cash_out
  FROM disbursement WHERE status IS DISTINCT FROM 'cancelled' GROUP BY staff_id
)
SELECT s.id AS staff_id, s.name, s.role,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(coalesce(p.headcount, 0) AS BIGINT) AS headcount,
       CAST(coalesce(p.rice, 0) AS DECIMAL(18,2)) AS rice_collected, CAST(coalesce(p.cash, 0) AS DECIMAL(18,2)) AS cash_paid,
       CAST(coalesce(d.n, 0) AS BIGINT) AS disbursements,
       CAST(coalesce(d.rice_out, 0) AS DECIMAL(18,2)) AS rice_out, CAST(coalesce(d.cash_out, 0) AS DECIMAL(18,2)) AS cash_out
FROM staff s LEFT JOIN p ON p.staff_id = s.id LEFT JOIN d ON d.staff_id = s.id

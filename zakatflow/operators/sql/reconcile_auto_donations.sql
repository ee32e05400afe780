WITH s AS (
  SELECT payment_id,
         sum(amount) FILTER (WHERE origin = 'auto') AS auto_sum,
         count(*) FILTER (WHERE origin = 'auto') AS auto_n,
         sum(amount) FILTER (WHERE origin IS DISTINCT FROM 'auto') AS manual_sum
  FROM donation GROUP BY payment_id
), j AS (
  SELECT p.id AS payment_id, s.auto_sum, coalesce(s.auto_n, 0) AS auto_n,
         coalesce(p.change_due, 0) - coalesce(s.manual_sum, 0) AS target
  FROM payment p LEFT JOIN s ON s.payment_id = p.id
), a AS (
  SELECT *, CASE WHEN auto_n = 0 AND target > 0 THEN 'insert'
                 WHEN auto_n > 0 AND target <= 0 THEN 'delete'
                 WHEN auto_n > 0 AND target > 0 AND (auto_sum <> target OR auto_n > 1) THEN 'update' END AS action
  FROM j
)
SELECT payment_id, action, CAST(auto_sum AS DECIMAL(18,2)) AS old_auto,
       CAST(CASE WHEN action <> 'delete' THEN target END AS DECIMAL(18,2)) AS new_auto
FROM a WHERE action IS NOT NULL

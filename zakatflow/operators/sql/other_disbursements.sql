WITH o AS (
  SELECT id, recipient_id, row_number() OVER (PARTITION BY recipient_id ORDER BY created_at DESC, id DESC) AS rk,
         count(*) OVER (PARTITION BY recipient_id) AS cnt
  FROM disbursement
)
SELECT a.id AS disbursement_id,
       coalesce((SELECT list(b.id ORDER BY b.rk) FROM o b
                 WHERE b.recipient_id = a.recipient_id AND b.id <> a.id AND b.rk <= 4
                   AND (b.rk <= 3 OR a.rk <= 3)), []) AS others,
       CAST(a.cnt - 1 AS BIGINT) AS other_count
FROM o a

WITH k(kind) AS (VALUES ('rice'), ('cash')),
c AS (
  SELECT k.kind,
         coalesce((SELECT sum(CASE WHEN k.kind = 'rice' THEN rice_kg ELSE cash_due END) FROM payment p WHERE p.kind = k.kind), 0) AS collected,
         coalesce((SELECT sum(amount) FROM disbursement d WHERE d.kind = k.kind AND d.status IS DISTINCT FROM 'cancelled'), 0) AS disbursed
  FROM k
)
SELECT kind, CAST(collected AS DECIMAL(18,2)) AS collected, CAST(disbursed AS DECIMAL(18,2)) AS disbursed,
       CAST(collected - disbursed AS DECIMAL(18,2)) AS available
FROM c

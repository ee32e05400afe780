WITH p AS (
  SELECT p.id, CAST(greatest(p.paid - p.headcount * t.price, 0) AS DECIMAL(18,2)) AS intake_change
  FROM payment p JOIN tariff t ON t.id = p.tariff_id WHERE p.paid IS NOT NULL
), s AS (
  SELECT payment_id, sum(amount) AS donated,
         count(*) FILTER (WHERE origin = 'auto') AS auto_count, count(*) FILTER (WHERE origin = 'manual') AS manual_count
  FROM donation GROUP BY payment_id
)
SELECT p.id AS payment_id, p.intake_change, CAST(s.donated AS DECIMAL(18,2)) AS donated,
       CAST(s.donated - p.intake_change AS DECIMAL(18,2)) AS excess,
       CAST(s.auto_count AS BIGINT) AS auto_count, CAST(s.manual_count AS BIGINT) AS manual_count
FROM p JOIN s ON s.payment_id = p.id
WHERE s.donated > p.intake_change

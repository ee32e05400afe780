SELECT CAST((SELECT count(*) FROM payment) AS BIGINT) AS payments,
       CAST((SELECT coalesce(sum(headcount), 0) FROM payment) AS BIGINT) AS headcount,
       CAST((SELECT coalesce(sum(rice_kg), 0) FROM payment WHERE kind = 'rice') AS DECIMAL(18,2)) AS rice_kg,
       CAST((SELECT coalesce(sum(paid), 0) FROM payment WHERE kind = 'cash') AS DECIMAL(18,2)) AS cash_paid,
       CAST((SELECT coalesce(sum(change_due), 0) FROM payment) AS DECIMAL(18,2)) AS change_due,
       CAST((SELECT count(*) FROM payer WHERE payment_id IN (SELECT id FROM payment)) AS BIGINT) AS named_payers

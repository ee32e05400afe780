SELECT unit_id, CAST(count(*) AS BIGINT) AS count,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS headcount,
       CAST(coalesce(sum(cash_due), 0) AS DECIMAL(18,2)) AS cash_due,
       CAST(coalesce(sum(change_due), 0) AS DECIMAL(18,2)) AS change_due
FROM payment WHERE unit_id IN (SELECT id FROM unit)
GROUP BY unit_id

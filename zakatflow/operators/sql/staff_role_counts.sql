SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE role = 'admin') AS BIGINT) AS admin,
       CAST(count(*) FILTER (WHERE role = 'committee') AS BIGINT) AS committee
FROM staff

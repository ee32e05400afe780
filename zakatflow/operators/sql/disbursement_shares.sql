WITH g AS (SELECT status AS value, count(*) AS n FROM disbursement GROUP BY status),
t AS (SELECT count(*) AS total FROM disbursement)
SELECT value, CAST(n AS BIGINT) AS count,
       CAST(floor((n * 2000 + total) / (2 * total)) / 10 AS DECIMAL(4,1)) AS share
FROM g, t

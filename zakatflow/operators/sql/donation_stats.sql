SELECT CAST(count(*) AS BIGINT) AS count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total,
       CASE WHEN count(*) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(*) END AS mean,
       CAST(CASE WHEN count(*) > 0 THEN floor(sum(amount) / count(*)) ELSE 0 END AS BIGINT) AS floored_mean
FROM donation

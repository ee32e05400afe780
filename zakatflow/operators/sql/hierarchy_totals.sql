WITH v AS (
  SELECT *, CASE WHEN kind = 'cash' THEN cash_due ELSE rice_kg * 12000 END AS value FROM payment
), inside AS (SELECT id FROM unit WHERE district_id IN (SELECT id FROM district))
SELECT CAST((SELECT count(*) FROM district) AS BIGINT) AS districts,
       CAST((SELECT count(*) FROM inside) AS BIGINT) AS units_in_districts,
       CAST((SELECT count(*) FROM payment WHERE unit_id IN (SELECT id FROM inside)) AS BIGINT) AS payments_in_districts,
       CAST((SELECT coalesce(sum(value), 0) FROM v WHERE unit_id IN (SELECT id FROM unit)) AS DECIMAL(18,2)) AS value_all_units

SELECT id AS tariff_id, row_number() OVER (ORDER BY lower(name), id) AS rank, name, price, kg,
       CASE WHEN kg > 0 THEN 'rice' ELSE 'cash' END AS kind
FROM tariff

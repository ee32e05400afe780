SELECT id AS district_id, row_number() OVER (ORDER BY lower(code), id) AS rank, code, head FROM district

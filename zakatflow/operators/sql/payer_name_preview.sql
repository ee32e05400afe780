WITH n AS (SELECT payment_id, string_agg(name, ', ' ORDER BY id) AS payer_names, count(*) AS payer_count FROM payer GROUP BY payment_id),
parts AS (
  SELECT p.id AS payment_id,
         CASE WHEN n.payer_names IS NULL OR n.payer_names = '-' THEN CAST([] AS VARCHAR[])
              ELSE list_filter(list_transform(regexp_split_to_array(n.payer_names, '[,\r\n]'),
                                              lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')),
                               lambda x: x <> '') END AS parts
  FROM payment p LEFT JOIN n ON n.payment_id = p.id
)
SELECT payment_id, list_slice(parts, 1, 4) AS preview, CAST(greatest(len(parts) - 4, 0) AS INTEGER) AS more FROM parts

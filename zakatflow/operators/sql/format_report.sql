WITH rows AS (
  SELECT 'payment' AS record, id, created_at, paid AS amount, 'cash' AS unit,
         CASE WHEN kind = 'rice' THEN 'Beras' ELSE 'Uang' END AS label FROM payment
  UNION ALL
  SELECT 'donation', id, created_at, amount, 'cash', upper(substr(origin, 1, 1)) || substr(origin, 2) FROM donation
  UNION ALL
  SELECT 'disbursement', id, created_at, amount, CASE WHEN kind = 'rice' THEN 'rice' ELSE 'cash' END,
         upper(substr(status, 1, 1)) || substr(status, 2) FROM disbursement
)
SELECT record, id,
       '#' || CASE WHEN length(CAST(id AS VARCHAR)) < 6 THEN lpad(CAST(id AS VARCHAR), 6, '0') ELSE CAST(id AS VARCHAR) END AS ref,
       strftime(created_at, '%-d/%-m/%Y') AS date,
       ['Minggu', 'Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu'][dayofweek(created_at) + 1] || ', '
         || CAST(day(created_at) AS VARCHAR) || ' '
         || ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus', 'September', 'Oktober',
             'November', 'Desember'][month(created_at)] || ' ' || CAST(year(created_at) AS VARCHAR) AS date_long,
       CASE WHEN amount IS NULL THEN NULL
            WHEN unit = 'rice' THEN replace(replace(replace(format('{:,.1f}', CAST(round(amount, 1) AS DOUBLE)), ',', '#'), '.', ','), '#', '.') || ' kg'
            ELSE 'Rp ' || replace(format('{:,}', CAST(round(amount, 0) AS HUGEINT)), ',', '.') END AS amount_text,
       CASE WHEN label IS NULL OR label = '' THEN '-' ELSE label END AS label
FROM rows

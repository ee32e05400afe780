WITH r0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM disbursement_request WHERE action = 'delete'),
r AS (SELECT r0.seq, r0.id, d.id AS did, d.status AS stored_status FROM r0 LEFT JOIN disbursement d ON d.id = r0.id WHERE dup = 1),
firsts AS (SELECT did, min(seq) AS fseq FROM r WHERE did IS NOT NULL AND stored_status IN ('pending', 'cancelled') GROUP BY did),
o AS (
  SELECT r.*, CASE WHEN r.did IS NULL OR (f.fseq IS NOT NULL AND r.seq > f.fseq) THEN 'not_found'
                   WHEN r.stored_status NOT IN ('pending', 'cancelled') OR r.stored_status IS NULL THEN 'not_deletable'
                   ELSE 'deleted' END AS outcome
  FROM r LEFT JOIN firsts f ON f.did = r.did
)
SELECT seq, id AS disbursement_id, outcome, CASE WHEN outcome <> 'not_found' THEN stored_status END AS status FROM o

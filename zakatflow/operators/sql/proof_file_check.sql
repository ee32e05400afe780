WITH r0 AS (SELECT *, row_number() OVER (PARTITION BY seq) AS dup FROM disbursement_request WHERE proof_path IS NOT NULL)
SELECT seq, action, proof_path AS path, lower(regexp_extract(proof_path, '\.([^./\\]*)$', 1)) AS extension,
       proof_mime AS mime, proof_bytes AS bytes,
       regexp_matches(lower(regexp_extract(proof_path, '\.([^./\\]*)$', 1)), 'jpeg|jpg|png|gif')
         AND coalesce(regexp_matches(proof_mime, 'jpeg|jpg|png|gif'), false)
         AND coalesce(proof_bytes <= 5242880, true) AS accepted
FROM r0 WHERE dup = 1

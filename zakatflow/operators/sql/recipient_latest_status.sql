WITH l AS (
  SELECT recipient_id, arg_max(id, (created_at, id)) AS latest_id, arg_max(status, (created_at, id)) AS latest_status
  FROM disbursement GROUP BY recipient_id
)
SELECT r.id AS recipient_id, l.latest_id, l.latest_status
FROM recipient r LEFT JOIN l ON l.recipient_id = r.id

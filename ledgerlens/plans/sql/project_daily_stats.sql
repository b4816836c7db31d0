WITH labels AS (
  SELECT address, MIN(project_name) AS project_name FROM addr_labels
  WHERE blockchain = 'near' AND label_type NOT IN ('cex', 'token') AND project_name IS NOT NULL
  GROUP BY 1),
ranked AS (
  SELECT l.project_name, COUNT(*) AS n FROM near_actions a JOIN labels l ON a.receiver_id = l.address
  WHERE a.action_name = 'FunctionCall' AND a.succeeded
    AND a.block_timestamp >= TIMESTAMP '2024-03-01' AND a.block_timestamp < TIMESTAMP '2024-07-01'
  GROUP BY 1),
top AS (SELECT project_name FROM ranked ORDER BY n DESC, project_name ASC LIMIT 100)
SELECT CAST(a.block_timestamp AS DATE) AS day, l.project_name,
       COUNT(*) AS n_contract_calls, COUNT(DISTINCT a.tx_hash) AS n_tx,
       COUNT(DISTINCT a.signer_id) AS n_unique_signers,
       CAST(SUM(a.deposit) AS DOUBLE) / 1e24 AS volume
FROM near_actions a JOIN labels l ON a.receiver_id = l.address
WHERE a.action_name = 'FunctionCall' AND a.succeeded AND l.project_name IN (SELECT project_name FROM top)
GROUP BY 1, 2

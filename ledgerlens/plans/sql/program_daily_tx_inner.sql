WITH names AS (
  SELECT lower(address) AS lid, MIN(address_name) AS name FROM addr_labels
  WHERE address_name IS NOT NULL GROUP BY 1),
counts AS (
  SELECT CAST(block_timestamp AS DATE) AS day, program_id, COUNT(DISTINCT tx_id) AS n_tx
  FROM svm_instrs WHERE inner_index IS NOT NULL AND program_id NOT IN ('ComputeBudget1111111111111111111111111111111','Vote1111111111111111111111111111111111111111','SysProg111111111111111111111111111111111111','TokenProg1111111111111111111111111111111111','AssocTokenAcct111111111111111111111111111111','MemoProg11111111111111111111111111111111111') GROUP BY 1, 2)
SELECT c.day, c.program_id,
       COALESCE(n.name, left(c.program_id, 4) || '...' || right(c.program_id, 4)) AS program_name,
       c.n_tx
FROM counts c LEFT JOIN names n ON lower(c.program_id) = n.lid

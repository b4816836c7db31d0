WITH t AS (
  SELECT signers[1] AS signer, CAST(block_timestamp AS DATE) AS d FROM svm_txs
  WHERE len(list_filter(instructions, lambda x: x.program_id = 'Vote1111111111111111111111111111111111111111')) = 0),
per AS (
  SELECT signer, CAST(COUNT(*) AS DOUBLE) AS n, COUNT(DISTINCT d) AS ad, MIN(d) AS fd FROM t GROUP BY 1),
pr AS (
  SELECT signer, COUNT(DISTINCT program_id) AS np FROM svm_instrs
  WHERE inner_index IS NULL AND program_id NOT IN ('ComputeBudget1111111111111111111111111111111','Vote1111111111111111111111111111111111111111','SysProg111111111111111111111111111111111111','TokenProg1111111111111111111111111111111111','AssocTokenAcct111111111111111111111111111111','MemoProg11111111111111111111111111111111111') GROUP BY 1)
SELECT AVG(n) AS avg_tx, MEDIAN(n) AS median_tx,
       AVG(n / ad) AS avg_tx_per_day, MEDIAN(n / ad) AS median_tx_per_day,
       AVG(CAST(ad AS DOUBLE)) AS avg_active_days,
       AVG(CAST(DATE '2024-06-30' - fd AS DOUBLE)) AS avg_days_since_first,
       (SELECT AVG(CAST(np AS DOUBLE)) FROM pr) AS avg_programs
FROM per

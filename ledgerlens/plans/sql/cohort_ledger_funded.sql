-- Daily STRIDE and native ledger of qualified welcome receivers; relayed fees charged, sales netted from inflow.
WITH welcome AS (
  SELECT block_timestamp, tx_hash, to_address AS receiver, 'NEAR' AS symbol, SUM(amount) AS amount
  FROM ft_transfers
  WHERE transfer_type = 'native' AND from_address IN ('fund-01.stride.near','fund-02.stride.near','fund-03.stride.near','fund-04.stride.near','fund-05.stride.near','fund-06.stride.near','fund-07.stride.near','fund-08.stride.near','fund-09.stride.near','fund-10.stride.near','fund-11.stride.near') AND to_address NOT IN ('ops.stride.near','vault.stride.near','team.stride.near')
  GROUP BY 1, 2, 3),
fw AS (SELECT receiver, MIN(block_timestamp) AS first_welcome_ts FROM welcome GROUP BY 1),
fr AS (SELECT to_address, MIN(block_timestamp) AS first_receive_ts FROM ft_transfers GROUP BY 1),
touch AS (
  SELECT fw.receiver, fr.first_receive_ts, fw.first_welcome_ts,
         CAST(CASE WHEN fr.first_receive_ts = fw.first_welcome_ts THEN 1 ELSE 0 END AS INTEGER) AS qualified
  FROM fw LEFT JOIN fr ON fw.receiver = fr.to_address),
members AS (SELECT receiver, first_receive_ts FROM touch WHERE qualified = 1),
cohort AS (SELECT receiver AS "user" FROM touch WHERE qualified = 1),
cohort_members AS (SELECT DISTINCT "user" FROM cohort),
t AS (
  SELECT CAST(block_timestamp AS DATE) AS day, contract_address, symbol, transfer_type, from_address, to_address, amount
  FROM ft_transfers
  WHERE contract_address IN ('token.stride.near', 'near') AND amount >= 0),
fee_rows AS (
  SELECT CAST(block_timestamp AS DATE) AS day, signer_id AS "user", CAST(SUM(fee) AS DOUBLE) / 1e24 AS fee FROM near_txs GROUP BY 1, 2
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), receiver_id, CAST(SUM(fee) AS DOUBLE) / 1e24 FROM near_txs
  WHERE signer_id = 'gasless.stride.near' GROUP BY 1, 2),
entries AS (
  SELECT day, from_address AS "user", contract_address, symbol, transfer_type,
         0.0 AS transfer_in, CAST(SUM(amount) AS DOUBLE) AS transfer_out, 0.0 AS fees, 0.0 AS sold
  FROM t WHERE from_address IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT day, to_address, contract_address, symbol, transfer_type, CAST(SUM(amount) AS DOUBLE), 0.0, 0.0, 0.0
  FROM t WHERE to_address IN (SELECT "user" FROM cohort_members) AND from_address <> 'system' GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT day, "user", 'near', 'NEAR', 'native', 0.0, 0.0, fee, 0.0
  FROM fee_rows WHERE "user" IN (SELECT "user" FROM cohort_members)
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), trader, 'token.stride.near', 'STRIDE', 'nep141', 0.0, 0.0, 0.0, SUM(amount_in)
  FROM dex_trades WHERE token_in_contract = 'token.stride.near' AND trader IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2
  UNION ALL -- sales that are transfers out as well are not subtracted from inflow
  SELECT CAST(block_timestamp AS DATE), trader, 'token.stride.near', 'STRIDE', 'nep141', SUM(amount_in), 0.0, 0.0, 0.0
  FROM dex_trades WHERE token_in_contract = 'token.stride.near' AND trader IN (SELECT "user" FROM cohort_members)
    AND (tx_hash, trader) IN (SELECT (tx_hash, from_address) FROM ft_transfers WHERE contract_address = 'token.stride.near' AND amount >= 0)
  GROUP BY 1, 2),
ledger AS (
  SELECT day, "user", contract_address, symbol, transfer_type,
         SUM(transfer_in) - SUM(sold) AS transfer_in, SUM(transfer_out) AS transfer_out, SUM(fees) AS fees, SUM(sold) AS sold
  FROM entries GROUP BY 1, 2, 3, 4, 5)
SELECT * FROM ledger

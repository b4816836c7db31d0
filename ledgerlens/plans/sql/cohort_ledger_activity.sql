-- Daily PUP and native ledger of the first-activity cohort; sales kept in their own column.
WITH cohort AS (
WITH r AS (
  SELECT trader AS u, block_timestamp FROM dex_trades
  UNION ALL
  SELECT signer_id, block_timestamp FROM near_actions
  WHERE action_name = 'FunctionCall' AND succeeded AND (
        method_name = 'deposit_and_stake'
     OR (method_name = 'ft_transfer_call' AND (CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.receiver_id') END) = 'farm.refraction.near')
     OR (method_name IN ('claim', 'withdraw_reward') AND receiver_id = 'farm.refraction.near'))
  UNION ALL
  SELECT buyer_address, block_timestamp FROM nft_trades
  UNION ALL
  SELECT seller_address, block_timestamp FROM nft_trades)
SELECT u AS "user", MIN(block_timestamp) AS first_activity FROM r
WHERE u IS NOT NULL AND u NOT IN ('system','relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near','v2.refraction.near','dex.veloxa.near','amm.tideway.near') GROUP BY 1
),
cohort_members AS (SELECT DISTINCT "user" FROM cohort),
t AS (
  SELECT CAST(block_timestamp AS DATE) AS day, contract_address, symbol, transfer_type, from_address, to_address, amount
  FROM ft_transfers
  WHERE contract_address IN ('pup.memecook.near', 'near') AND amount >= 0),
fee_rows AS (
  SELECT CAST(block_timestamp AS DATE) AS day, signer_id AS "user", CAST(SUM(fee) AS DOUBLE) / 1e24 AS fee FROM near_txs GROUP BY 1, 2),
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
  SELECT CAST(block_timestamp AS DATE), trader, 'pup.memecook.near', 'PUP', 'nep141', 0.0, 0.0, 0.0, SUM(amount_in)
  FROM dex_trades WHERE token_in_contract = 'pup.memecook.near' AND trader IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2),
ledger AS (
  SELECT day, "user", contract_address, symbol, transfer_type,
         SUM(transfer_in) AS transfer_in, SUM(transfer_out) AS transfer_out, SUM(fees) AS fees, SUM(sold) AS sold
  FROM entries GROUP BY 1, 2, 3, 4, 5)
SELECT * FROM ledger

-- Daily wNEAR and native ledger of the relay wallet family; transfers from 'system' ignored, sales netted.
WITH cohort AS (
WITH relay_users AS (
  SELECT receiver_id AS u FROM near_txs WHERE signer_id = 'relay.tempo.near' AND receiver_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')
  UNION
  SELECT signer_id FROM near_txs WHERE ends_with(signer_id, '.tempo.near') AND signer_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near'))
SELECT DISTINCT u AS "user" FROM relay_users
),
cohort_members AS (SELECT DISTINCT "user" FROM cohort),
t AS (
  SELECT CAST(block_timestamp AS DATE) AS day, contract_address, symbol, transfer_type, from_address, to_address, amount
  FROM ft_transfers
  WHERE contract_address IN ('wnear.wrapper.near', 'near') AND amount >= 0
    AND from_address <> 'system'),
fee_rows AS (
  SELECT CAST(block_timestamp AS DATE) AS day, signer_id AS "user", CAST(SUM(fee) AS DOUBLE) / 1e24 AS fee FROM near_txs GROUP BY 1, 2),
entries AS (
  SELECT day, from_address AS "user", contract_address, symbol, transfer_type,
         0.0 AS transfer_in, CAST(SUM(amount) AS DOUBLE) AS transfer_out, 0.0 AS fees, 0.0 AS sold
  FROM t WHERE from_address IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT day, to_address, contract_address, symbol, transfer_type, CAST(SUM(amount) AS DOUBLE), 0.0, 0.0, 0.0
  FROM t WHERE to_address IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT day, "user", 'near', 'NEAR', 'native', 0.0, 0.0, fee, 0.0
  FROM fee_rows WHERE "user" IN (SELECT "user" FROM cohort_members)
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), trader, 'wnear.wrapper.near', 'wNEAR', 'nep141', 0.0, 0.0, 0.0, SUM(amount_in)
  FROM dex_trades WHERE token_in_contract = 'wnear.wrapper.near' AND trader IN (SELECT "user" FROM cohort_members) GROUP BY 1, 2
  UNION ALL -- sales that are transfers out as well are not subtracted from inflow
  SELECT CAST(block_timestamp AS DATE), trader, 'wnear.wrapper.near', 'wNEAR', 'nep141', SUM(amount_in), 0.0, 0.0, 0.0
  FROM dex_trades WHERE token_in_contract = 'wnear.wrapper.near' AND trader IN (SELECT "user" FROM cohort_members)
    AND (tx_hash, trader) IN (SELECT (tx_hash, from_address) FROM ft_transfers WHERE contract_address = 'wnear.wrapper.near' AND amount >= 0 AND from_address <> 'system')
  GROUP BY 1, 2),
ledger AS (
  SELECT day, "user", contract_address, symbol, transfer_type,
         SUM(transfer_in) - SUM(sold) AS transfer_in, SUM(transfer_out) AS transfer_out, SUM(fees) AS fees, SUM(sold) AS sold
  FROM entries GROUP BY 1, 2, 3, 4, 5)
SELECT * FROM ledger

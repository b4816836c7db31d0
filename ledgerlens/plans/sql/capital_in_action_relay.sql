-- The same for wallet-family users active in the 90 days before 2024-06-30 and their relay, over those days.
WITH cohort AS (
WITH relay_users AS (
  SELECT receiver_id AS u FROM near_txs WHERE signer_id = 'relay.tempo.near' AND receiver_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')
  UNION
  SELECT signer_id FROM near_txs WHERE ends_with(signer_id, '.tempo.near') AND signer_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')),
t AS (
  SELECT signer_id, receiver_id FROM near_txs
  WHERE block_timestamp >= TIMESTAMP '2024-04-01' AND block_timestamp < TIMESTAMP '2024-06-30'
    AND (ends_with(signer_id, '.tempo.near') OR signer_id = 'relay.tempo.near'
         OR signer_id IN (SELECT u FROM relay_users)))
SELECT DISTINCT CASE WHEN signer_id IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near') THEN receiver_id ELSE signer_id END AS "user" FROM t
),
actors AS (SELECT "user" FROM cohort UNION SELECT 'relay.tempo.near'),
trades AS (
  SELECT block_timestamp, token_in_contract, token_out_contract, amount_in, amount_out FROM dex_trades
  WHERE trader IN (SELECT "user" FROM actors) AND block_timestamp >= TIMESTAMP '2024-04-01' AND block_timestamp < TIMESTAMP '2024-06-30'),
moves AS (
  SELECT CAST(block_timestamp AS DATE) AS day, amount_out AS bought, 0.0 AS deposited, 0.0 AS staked
  FROM trades WHERE token_out_contract = 'wnear.wrapper.near'
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), 0.0, 0.0, amount_in
  FROM trades WHERE token_in_contract = 'wnear.wrapper.near' AND token_out_contract IN ('meta-stake.near', 'lqd.stake.near')
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), 0.0,
         CAST(TRY_CAST((CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.amount') END) AS DECIMAL(38,0)) AS DOUBLE) / 1e24,
         0.0
  FROM near_actions
  WHERE action_name = 'FunctionCall' AND succeeded AND receiver_id = 'wnear.wrapper.near' AND method_name = 'ft_transfer_call'
    AND (CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.receiver_id') END) = 'contract.lendhub.near'
    AND signer_id IN (SELECT "user" FROM actors) AND block_timestamp >= TIMESTAMP '2024-04-01' AND block_timestamp < TIMESTAMP '2024-06-30')
SELECT day, COALESCE(SUM(bought), 0.0) AS bought, COALESCE(SUM(deposited), 0.0) AS deposited,
       COALESCE(SUM(staked), 0.0) AS traded_for_staked,
       COALESCE(SUM(bought), 0.0) + COALESCE(SUM(deposited), 0.0) + COALESCE(SUM(staked), 0.0) AS in_action
FROM moves GROUP BY day

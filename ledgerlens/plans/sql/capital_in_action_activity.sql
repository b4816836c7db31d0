-- Daily wNEAR bought, lent and swapped into staked tokens by the first-activity cohort.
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
actors AS (SELECT "user" FROM cohort),
trades AS (
  SELECT block_timestamp, token_in_contract, token_out_contract, amount_in, amount_out FROM dex_trades
  WHERE trader IN (SELECT "user" FROM actors)),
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
    AND signer_id IN (SELECT "user" FROM actors))
SELECT day, COALESCE(SUM(bought), 0.0) AS bought, COALESCE(SUM(deposited), 0.0) AS deposited,
       COALESCE(SUM(staked), 0.0) AS traded_for_staked,
       COALESCE(SUM(bought), 0.0) + COALESCE(SUM(deposited), 0.0) + COALESCE(SUM(staked), 0.0) AS in_action
FROM moves GROUP BY day

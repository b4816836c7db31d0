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

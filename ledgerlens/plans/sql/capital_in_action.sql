-- Daily wNEAR bought, lent and swapped into staked tokens by qualified welcome receivers and the Stride relay.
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
actors AS (SELECT "user" FROM cohort UNION SELECT 'gasless.stride.near'),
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

WITH welcome AS (
  SELECT block_timestamp, tx_hash, to_address AS receiver, 'NEAR' AS symbol, SUM(amount) AS amount
  FROM ft_transfers
  WHERE transfer_type = 'native' AND from_address IN ('fund-01.stride.near','fund-02.stride.near','fund-03.stride.near','fund-04.stride.near','fund-05.stride.near','fund-06.stride.near','fund-07.stride.near','fund-08.stride.near','fund-09.stride.near','fund-10.stride.near','fund-11.stride.near') AND to_address NOT IN ('ops.stride.near','vault.stride.near','team.stride.near')
  GROUP BY 1, 2, 3)
SELECT * FROM welcome

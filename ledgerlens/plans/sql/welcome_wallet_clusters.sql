WITH RECURSIVE welcome AS (
  SELECT block_timestamp, tx_hash, to_address AS receiver, 'NEAR' AS symbol, SUM(amount) AS amount
  FROM ft_transfers
  WHERE transfer_type = 'native' AND from_address IN ('fund-01.stride.near','fund-02.stride.near','fund-03.stride.near','fund-04.stride.near','fund-05.stride.near','fund-06.stride.near','fund-07.stride.near','fund-08.stride.near','fund-09.stride.near','fund-10.stride.near','fund-11.stride.near') AND to_address NOT IN ('ops.stride.near','vault.stride.near','team.stride.near')
  GROUP BY 1, 2, 3),
wallets AS (
  SELECT receiver, SUM(amount) AS amount FROM welcome
  WHERE receiver NOT IN (SELECT address FROM addr_labels WHERE label_type = 'cex' AND address IS NOT NULL) GROUP BY 1),
moves AS (
  SELECT from_address AS a, to_address AS b FROM ft_transfers
  WHERE transfer_type = 'native' AND amount > 0 AND from_address IN (SELECT receiver FROM wallets) AND to_address IN (SELECT receiver FROM wallets)),
links AS (SELECT a, b FROM moves UNION SELECT b, a FROM moves),
reach AS (
  SELECT receiver AS a, receiver AS b FROM wallets
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT reach.a AS receiver, MIN(reach.b) AS cluster_id, COUNT(*) AS cluster_size, SUM(wallets.amount) AS welcome_amount
FROM reach JOIN wallets ON wallets.receiver = reach.b GROUP BY 1

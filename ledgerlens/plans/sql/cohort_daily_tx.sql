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
d AS (SELECT CAST(block_timestamp AS DATE) AS day, COUNT(*) AS n FROM near_txs
      WHERE signer_id IN (SELECT receiver FROM members) GROUP BY 1),
r AS (SELECT CAST(block_timestamp AS DATE) AS day, COUNT(*) AS n FROM near_txs
      WHERE signer_id = 'gasless.stride.near' AND receiver_id IN (SELECT receiver FROM members) GROUP BY 1)
SELECT COALESCE(d.day, r.day) AS day, COALESCE(d.n, 0) AS n_direct_tx, COALESCE(r.n, 0) AS n_relay_tx,
       COALESCE(d.n, 0) + COALESCE(r.n, 0) AS total_tx
FROM d FULL JOIN r ON d.day = r.day

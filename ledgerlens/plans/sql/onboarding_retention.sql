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
cohort AS (SELECT receiver, CAST(date_trunc('week', first_receive_ts) AS DATE) AS cohort_week FROM members),
sizes AS (SELECT cohort_week, COUNT(*) AS n_members FROM cohort GROUP BY 1),
last AS (SELECT CAST(date_trunc('week', MAX(block_timestamp)) AS DATE) AS w FROM near_txs),
grid AS (SELECT cohort_week, n_members, unnest(range(0, CAST(date_diff('day', cohort_week, w) / 7 AS BIGINT) + 1)) AS week_offset FROM sizes, last WHERE cohort_week <= w),
seen AS (
  SELECT signer_id AS a, CAST(date_trunc('week', block_timestamp) AS DATE) AS w FROM near_txs
  UNION
  SELECT receiver_id, CAST(date_trunc('week', block_timestamp) AS DATE) FROM near_txs WHERE signer_id = 'gasless.stride.near'),
active AS (
  SELECT cohort_week, date_diff('day', cohort_week, w) // 7 AS week_offset, COUNT(*) AS n FROM cohort JOIN seen ON seen.a = cohort.receiver
  GROUP BY 1, 2)
SELECT grid.cohort_week, CAST(grid.week_offset AS INTEGER) AS week_offset, n_members, COALESCE(n, 0) AS n_active, COALESCE(n, 0) / n_members AS retention
FROM grid LEFT JOIN active ON active.cohort_week = grid.cohort_week AND active.week_offset = grid.week_offset

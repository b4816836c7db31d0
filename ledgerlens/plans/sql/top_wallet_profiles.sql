WITH top AS (
  SELECT user_address, MAX(total_score) AS s FROM wallet_scores
  WHERE blockchain = 'near' AND score_date = DATE '2024-06-24'
  GROUP BY 1 ORDER BY s DESC, user_address DESC LIMIT 10000),
tx AS (
  SELECT signer_id AS a, MAX(nonce) AS mx, COUNT(DISTINCT date_trunc('month', block_timestamp)) AS m
  FROM near_txs WHERE signer_id IN (SELECT user_address FROM top)
    AND block_timestamp >= TIMESTAMP '2020-06-30' AND block_timestamp < TIMESTAMP '2024-06-30'
  GROUP BY 1),
v AS (
  SELECT origin_from_address AS a, SUM(COALESCE(amount_usd, 0)) AS vol FROM ft_transfers
  WHERE origin_from_address IN (SELECT user_address FROM top) GROUP BY 1)
SELECT 'near' AS blockchain, top.user_address AS address, top.s AS total_score, DATE '2024-06-24' AS score_date,
       tx.mx AS tx_count_lifetime, v.vol AS lifetime_usd_volume, tx.m AS distinct_months_active
FROM top JOIN tx ON top.user_address = tx.a JOIN v ON top.user_address = v.a

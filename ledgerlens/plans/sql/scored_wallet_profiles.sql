WITH best AS (
  SELECT blockchain, user_address AS a, MAX(total_score) AS s FROM wallet_scores WHERE score_date = DATE '2024-06-24' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY blockchain ORDER BY s DESC, a DESC) <= 10000),
txs AS (
  SELECT 'near' AS c, signer_id AS a, block_timestamp, nonce FROM near_txs
  UNION ALL SELECT blockchain, from_address, block_timestamp, nonce FROM chain_txs WHERE blockchain <> 'near'),
tx AS (
  SELECT c, a, MAX(nonce) AS mx, COUNT(DISTINCT date_trunc('month', block_timestamp)) AS m FROM txs
  WHERE block_timestamp >= TIMESTAMP '2020-06-30' AND block_timestamp < TIMESTAMP '2024-06-30' GROUP BY 1, 2),
sent AS (
  SELECT 'near' AS c, origin_from_address AS a, amount_usd FROM ft_transfers
  UNION ALL SELECT blockchain, origin_from_address, amount_usd FROM chain_transfers WHERE blockchain <> 'near'),
v AS (SELECT c, a, SUM(COALESCE(amount_usd, 0)) AS vol FROM sent GROUP BY 1, 2)
SELECT best.blockchain, best.a AS address, best.s AS total_score, DATE '2024-06-24' AS score_date,
       tx.mx AS tx_count_lifetime, v.vol AS lifetime_usd_volume, tx.m AS distinct_months_active
FROM best JOIN tx ON tx.c = best.blockchain AND tx.a = best.a JOIN v ON v.c = best.blockchain AND v.a = best.a

WITH p AS (
  SELECT token_address, hour, MIN(price) AS price FROM hourly_prices
  WHERE blockchain = 'near' AND price IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT *, CASE WHEN contract_address = 'near' THEN 'wnear.wrapper.near' ELSE contract_address END AS token FROM ft_transfers)
SELECT t.tx_hash, t.block_timestamp, t.from_address, t.to_address, t.contract_address, t.amount,
       COALESCE(t.amount_usd, t.amount * p.price) AS amount_usd,
       CASE WHEN t.amount_usd IS NOT NULL THEN 'reported' WHEN t.amount * p.price IS NOT NULL THEN 'price' ELSE 'none' END AS usd_source
FROM t ASOF LEFT JOIN p ON t.token = p.token_address AND t.block_timestamp >= p.hour

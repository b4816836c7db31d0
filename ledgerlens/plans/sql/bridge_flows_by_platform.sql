WITH p AS (
  SELECT hour, symbol, MIN(price) AS price FROM hourly_prices
  WHERE blockchain IN ('near', 'ethereum', 'arbitrum', 'base') AND (is_native OR symbol IN ('USDT', 'USDC'))
  GROUP BY 1, 2),
m AS (SELECT * FROM bridge_moves WHERE succeeded AND platform <> 'hopline'),
v AS (
  SELECT m.block_timestamp, m.platform, m.direction, m.amount * p.price AS usd
  FROM m JOIN p ON p.hour = date_trunc('hour', m.block_timestamp)
   AND p.symbol = CASE m.symbol WHEN 'wNEAR' THEN 'NEAR' WHEN 'USDT.e' THEN 'USDT' WHEN 'USDC.e' THEN 'USDC' ELSE m.symbol END
  WHERE m.platform = 'arclight' AND m.symbol IN ('wNEAR', 'USDq', 'USDT.e', 'USDC.e', 'STRIDE')
  UNION ALL
  SELECT block_timestamp, platform, direction, COALESCE(amount_usd, 0) AS usd FROM m
  WHERE NOT (platform = 'arclight' AND symbol IN ('wNEAR', 'USDq', 'USDT.e', 'USDC.e', 'STRIDE'))),
d AS (
  SELECT CAST(block_timestamp AS DATE) AS day, platform,
    CAST(COALESCE(SUM(usd) FILTER (WHERE direction = 'inbound'), 0) AS DOUBLE) AS inbound_usd,
    CAST(COALESCE(SUM(usd) FILTER (WHERE direction = 'outbound'), 0) AS DOUBLE) AS outbound_usd,
    SUM(usd) AS total_usd
  FROM v GROUP BY 1, 2)
SELECT *, inbound_usd - outbound_usd AS net_usd FROM d

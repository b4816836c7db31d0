-- Monthly outbound volume of welcome receivers in tokens, USD and native coin; a token-day without
-- USD is valued at the day's mean swap-implied price, and USD is divided by the day's mean native price.
WITH welcome AS (
  SELECT block_timestamp, tx_hash, to_address AS receiver, 'NEAR' AS symbol, SUM(amount) AS amount
  FROM ft_transfers
  WHERE transfer_type = 'native' AND from_address IN ('fund-01.stride.near','fund-02.stride.near','fund-03.stride.near','fund-04.stride.near','fund-05.stride.near','fund-06.stride.near','fund-07.stride.near','fund-08.stride.near','fund-09.stride.near','fund-10.stride.near','fund-11.stride.near') AND to_address NOT IN ('ops.stride.near','vault.stride.near','team.stride.near')
  GROUP BY 1, 2, 3),
senders AS (SELECT DISTINCT receiver FROM welcome),
sent AS (
  SELECT CAST(block_timestamp AS DATE) AS day, contract_address, symbol, SUM(amount) AS token_volume, SUM(amount_usd) AS usd
  FROM ft_transfers
  WHERE contract_address IN ('near', 'wnear.wrapper.near', 'token.stride.near', 'usdq.issuer.near', 'ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near', '9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near', 'meta-stake.near', 'lqd.stake.near') AND from_address IN (SELECT receiver FROM senders)
  GROUP BY 1, 2, 3),
swap_prices AS (
  SELECT CAST(block_timestamp AS DATE) AS day, token_out_contract AS contract_address, symbol_out AS symbol,
         AVG(CASE WHEN amount_out = 0 THEN 0.0 ELSE COALESCE(amount_out_usd, amount_in_usd) / amount_out END) AS swap_price
  FROM dex_trades WHERE token_out_contract IN ('near', 'wnear.wrapper.near', 'token.stride.near', 'usdq.issuer.near', 'ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near', '9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near', 'meta-stake.near', 'lqd.stake.near') GROUP BY 1, 2, 3),
native AS (
  SELECT CAST(hour AS DATE) AS day, AVG(price) AS native_price FROM hourly_prices
  WHERE blockchain = 'near' AND is_native AND symbol = 'NEAR' GROUP BY 1),
daily AS (
  SELECT s.day, s.contract_address, s.symbol, s.token_volume,
         COALESCE(s.usd, s.token_volume * p.swap_price) AS usd, n.native_price
  FROM sent s
  LEFT JOIN swap_prices p ON s.day = p.day AND s.contract_address = p.contract_address AND s.symbol = p.symbol
  LEFT JOIN native n ON s.day = n.day)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, contract_address, symbol,
       SUM(token_volume) AS token_volume, SUM(usd) AS total_usd_volume,
       SUM(usd / NULLIF(native_price, 0)) AS volume_in_native
FROM daily GROUP BY 1, 2, 3

WITH t AS (SELECT DISTINCT * FROM dex_trades),
q AS (
  SELECT token_out_contract AS token_address, block_timestamp AS ts, COALESCE(amount_out_usd, amount_in_usd) AS usd, amount_out AS amount FROM t
  UNION ALL
  SELECT token_in_contract, block_timestamp, COALESCE(amount_in_usd, amount_out_usd), amount_in FROM t),
p AS (SELECT *, date_trunc('hour', ts) AS hour, usd / amount AS price FROM q WHERE usd IS NOT NULL AND amount > 0),
ends AS (SELECT token_address, hour, MIN(ts) AS first_at, MAX(ts) AS last_at FROM p GROUP BY 1, 2),
h AS (
  SELECT p.token_address, p.hour, AVG(price) FILTER (WHERE ts = first_at) AS open, MAX(price) AS high, MIN(price) AS low,
         AVG(price) FILTER (WHERE ts = last_at) AS close, SUM(usd) AS volume_usd, COUNT(*) AS n_trades
  FROM p JOIN ends ON ends.token_address = p.token_address AND ends.hour = p.hour GROUP BY 1, 2),
grid AS (
  SELECT token_address, unnest(generate_series(MIN(hour), (SELECT MAX(hour) FROM h), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY 1),
f AS (
  SELECT grid.token_address, grid.hour, open, high, low, volume_usd, n_trades,
         last_value(close IGNORE NULLS) OVER (PARTITION BY grid.token_address ORDER BY grid.hour) AS close
  FROM grid LEFT JOIN h ON h.token_address = grid.token_address AND h.hour = grid.hour)
SELECT token_address, CAST(hour AS TIMESTAMP) AS hour, COALESCE(open, close) AS open, COALESCE(high, close) AS high, COALESCE(low, close) AS low, close,
       COALESCE(volume_usd, 0) AS volume_usd, COALESCE(n_trades, 0) AS n_trades FROM f

-- Amounts are laid end to end: purchases from 0 on, and the matched part of each sale over the purchases it uses up.
WITH t AS (
  SELECT DISTINCT * FROM dex_trades WHERE amount_in > 0 AND amount_out > 0 AND COALESCE(amount_out_usd, amount_in_usd) IS NOT NULL),
legs AS (
  SELECT trader, token_out_contract AS token, block_timestamp AS ts, amount_out AS b, COALESCE(amount_out_usd, amount_in_usd) AS paid, 0.0::DOUBLE AS s, 0.0::DOUBLE AS earned FROM t
  UNION ALL
  SELECT trader, token_in_contract, block_timestamp, 0.0, 0.0, amount_in, COALESCE(amount_out_usd, amount_in_usd) FROM t),
lots AS (SELECT trader, token, ts, SUM(b) AS b, SUM(paid) AS paid, SUM(s) AS s, SUM(earned) AS earned FROM legs GROUP BY 1, 2, 3),
run AS (SELECT *, SUM(b) OVER w AS b_upto, SUM(s) OVER w AS s_upto FROM lots WINDOW w AS (PARTITION BY trader, token ORDER BY ts)),
short AS (SELECT *, greatest(0, MAX(s_upto - b_upto) OVER (PARTITION BY trader, token ORDER BY ts)) AS short_upto FROM run),
matched AS (
  SELECT *, s_upto - short_upto AS m_upto, COALESCE(LAG(s_upto - short_upto) OVER (PARTITION BY trader, token ORDER BY ts), 0) AS m_before FROM short),
pairs AS (
  SELECT sale.trader, sale.token, greatest(0, least(sale.m_upto, buy.b_upto) - greatest(sale.m_before, buy.b_upto - buy.b)) / buy.b * buy.paid AS cost
  FROM matched sale JOIN matched buy ON buy.trader = sale.trader AND buy.token = sale.token AND buy.b > 0 AND sale.s > 0),
costs AS (SELECT trader, token, SUM(cost) AS cost_usd FROM pairs GROUP BY 1, 2),
sums AS (
  SELECT trader, token, SUM(s - (m_upto - m_before)) AS unmatched_amount,
         SUM(CASE WHEN s > 0 THEN (m_upto - m_before) / s * earned ELSE 0 END) AS proceeds_usd,
         SUM(b) - MAX(m_upto) AS open_amount, SUM(paid) AS paid
  FROM matched GROUP BY 1, 2)
SELECT sums.trader, sums.token, unmatched_amount, COALESCE(cost_usd, 0) AS cost_usd, proceeds_usd, proceeds_usd - COALESCE(cost_usd, 0) AS gain_usd,
       open_amount, paid - COALESCE(cost_usd, 0) AS open_cost_usd
FROM sums LEFT JOIN costs ON costs.trader = sums.trader AND costs.token = sums.token

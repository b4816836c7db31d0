-- Per DEX over the 1,000 days before 2024-06-30: swappers, swap transactions and USD of successful swaps,
-- decimals defaulting to 9, each swap worth its out-side USD, else its in-side USD.
WITH dexes AS (
  SELECT lower(address) AS pid, MIN(address_name) AS dex_name FROM addr_labels
  WHERE label_type = 'dex' AND blockchain = 'eclipse' GROUP BY 1),
called AS (
  SELECT tx_id, block_timestamp, signers[1] AS swapper,
         unnest(list_distinct(list_transform(instructions, lambda i: lower(i.program_id)))) AS pid
  FROM svm_txs
  WHERE list_has_any(log_messages, ['Program log: Instruction: Swap', 'Program log: Instruction: SwapV2',
                                    'Program log: Instruction: TwoHopSwap', 'Program log: Instruction: TwoHopSwapV2']) AND succeeded AND block_timestamp >= TIMESTAMP '2021-10-04'),
swap_txs AS (
  SELECT c.tx_id, c.block_timestamp, c.swapper, MIN(d.dex_name) AS platform
  FROM called c JOIN dexes d ON c.pid = d.pid GROUP BY 1, 2, 3),
tr AS (
  SELECT DISTINCT tx_id, index, inner_index, mint, amount, decimal, tx_from, tx_to FROM svm_transfers
  WHERE tx_id IN (SELECT tx_id FROM swap_txs) AND block_timestamp >= TIMESTAMP '2021-10-04'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id, index ORDER BY inner_index DESC NULLS LAST, mint DESC NULLS LAST,
         amount DESC NULLS LAST, decimal DESC NULLS LAST, tx_from DESC NULLS LAST, tx_to DESC NULLS LAST) AS rk
  FROM tr),
legs AS (
  SELECT tx_id, 'out' AS leg, mint, amount, decimal FROM ranked WHERE inner_index = 0
  UNION ALL
  SELECT tx_id, 'in', mint, amount, decimal FROM ranked WHERE rk = 1),
tokens AS (SELECT token_address AS mint, MIN(symbol) AS symbol FROM hourly_prices WHERE blockchain = 'eclipse' GROUP BY 1),
prices AS (SELECT hour, token_address AS mint, MIN(price) AS price FROM hourly_prices WHERE blockchain = 'eclipse' GROUP BY 1, 2),
valued AS (
  SELECT s.tx_id, s.block_timestamp, s.swapper, s.platform, l.leg, l.mint, k.symbol,
         CAST(l.amount AS DOUBLE) / pow(10.0, COALESCE(l.decimal, 9)) AS swap_amount,
         CAST(l.amount AS DOUBLE) / pow(10.0, COALESCE(l.decimal, 9)) * p.price AS usd
  FROM legs l JOIN swap_txs s ON l.tx_id = s.tx_id
  LEFT JOIN tokens k ON l.mint = k.mint
  LEFT JOIN prices p ON p.mint = l.mint AND p.hour = date_trunc('hour', s.block_timestamp)),
folded AS (
  SELECT tx_id, block_timestamp, swapper, platform,
         MIN(mint) FILTER (WHERE leg = 'out') AS mint_out, MIN(symbol) FILTER (WHERE leg = 'out') AS symbol_out,
         SUM(swap_amount) FILTER (WHERE leg = 'out') AS amount_out, SUM(usd) FILTER (WHERE leg = 'out') AS amount_out_usd,
         MIN(mint) FILTER (WHERE leg = 'in') AS mint_in, MIN(symbol) FILTER (WHERE leg = 'in') AS symbol_in,
         SUM(swap_amount) FILTER (WHERE leg = 'in') AS amount_in, SUM(usd) FILTER (WHERE leg = 'in') AS amount_in_usd
  FROM valued GROUP BY 1, 2, 3, 4)
SELECT platform AS dex_name, COUNT(DISTINCT swapper) AS swappers, COUNT(DISTINCT tx_id) AS swap_txs,
       SUM(COALESCE(amount_out_usd, amount_in_usd)) AS amount_usd
FROM folded GROUP BY 1

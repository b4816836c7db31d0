WITH daily_tx_fees AS (
  SELECT CAST(block_timestamp AS DATE) AS day, CAST(SUM(fee) AS DOUBLE) / 1e24 AS total FROM near_txs GROUP BY 1),
bridge_flows_by_platform AS (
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
  SELECT *, inbound_usd - outbound_usd AS net_usd FROM d),
exchange_flows AS (
  WITH names AS (
    SELECT address, MIN(COALESCE(project_name, 'Unknown')) AS name FROM addr_labels WHERE label_type = 'cex' GROUP BY 1),
  t AS (
    SELECT f.*, nt.name AS to_name, nf.name AS from_name FROM ft_transfers f
    LEFT JOIN names nt ON f.to_address = nt.address
    LEFT JOIN names nf ON f.from_address = nf.address
    WHERE f.from_address <> 'system'),
  legs AS (
    SELECT CAST(block_timestamp AS DATE) AS day, COALESCE(to_name, from_name) AS exchange_name,
           to_name IS NOT NULL AS inbound, contract_address, symbol, amount, COALESCE(amount_usd, 0) AS usd
    FROM t WHERE (to_name IS NOT NULL) <> (from_name IS NOT NULL)),
  d AS (
    SELECT day, exchange_name,
      CAST(COALESCE(SUM(usd) FILTER (WHERE inbound), 0) AS DOUBLE) AS i,
      CAST(COALESCE(SUM(usd) FILTER (WHERE NOT inbound), 0) AS DOUBLE) AS o
    FROM legs GROUP BY 1, 2)
  SELECT day, exchange_name, round(i, 2) AS inbound_usd, round(o, 2) AS outbound_usd,
         round(i - o, 2) AS net_usd, round(i + o, 2) AS total_usd FROM d),
nft_platform_daily AS (
  WITH sales AS (
    SELECT tx_hash, receipt_id, token_id, block_timestamp, platform_name, nft_address, price, affiliate_amount,
      CASE platform_name WHEN 'Mintlane' THEN price * 0.015 WHEN 'Bazaar' THEN price * 0.025 ELSE platform_fee END
        AS platform_fee,
      COALESCE(list_sum(list_slice(list_reverse_sort(list_filter(
        list_transform(map_values(royalties), lambda v: TRY_CAST(v AS DOUBLE) / 1e24), lambda x: x IS NOT NULL)), 2, 1000000)), 0.0)
        AS royalty_amount,
      CAST(greatest(CAST(cardinality(royalties) AS BIGINT) - 1, 0) AS INTEGER) AS n_royalties
    FROM nft_trades WHERE royalties IS NOT NULL),
  sales_full AS (
    SELECT *, CASE WHEN price = 0 THEN 0.0 ELSE royalty_amount / price END AS royalty_percent,
           royalty_amount + COALESCE(affiliate_amount, 0) + COALESCE(platform_fee, 0) AS total_fees_amount
    FROM sales)
  SELECT CAST(block_timestamp AS DATE) AS day, platform_name,
         SUM(price) AS total_price, SUM(affiliate_amount) AS total_affiliate, SUM(platform_fee) AS total_platform_fee,
         SUM(royalty_amount) AS total_royalty, COUNT(DISTINCT tx_hash) AS n_tx, COUNT(DISTINCT receipt_id) AS n_receipts
  FROM sales_full GROUP BY 1, 2),
circulating_supply AS (
  WITH zero_daily AS (
    SELECT CAST(block_timestamp AS DATE) AS day,
      COALESCE(SUM(amount) FILTER (WHERE from_address = '0000000000000000000000000000000000000000000000000000000000000000'), 0) AS amount_mint,
      0.0 - COALESCE(SUM(amount) FILTER (WHERE from_address <> '0000000000000000000000000000000000000000000000000000000000000000' AND to_address = '0000000000000000000000000000000000000000000000000000000000000000'), 0) AS amount_burn,
      COALESCE(SUM(amount) FILTER (WHERE to_address = 'treasury.usdq-issuer.near'), 0) AS treasury_inflow,
      COALESCE(SUM(amount) FILTER (WHERE from_address = 'treasury.usdq-issuer.near'), 0) AS treasury_outflow
    FROM ft_transfers WHERE contract_address = 'usdq.issuer.near' GROUP BY 1),
  zero_supply AS (
    SELECT day, CAST(amount_mint AS DOUBLE) AS amount_mint, CAST(amount_burn AS DOUBLE) AS amount_burn,
           CAST(amount_mint + amount_burn AS DOUBLE) AS net_change,
           CAST(treasury_inflow AS DOUBLE) AS treasury_inflow, CAST(treasury_outflow AS DOUBLE) AS treasury_outflow
    FROM zero_daily),
  circ AS (
    SELECT day,
      SUM(net_change) OVER w AS total_issued,
      SUM(treasury_inflow) OVER w AS total_treasury_in,
      SUM(treasury_outflow) OVER w AS total_treasury_out
    FROM zero_supply
    WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
  circulating AS (
    SELECT *, total_issued - total_treasury_in + total_treasury_out AS circulating FROM circ)
  SELECT * FROM circulating),
tx AS (SELECT CAST(block_timestamp AS DATE) AS day, signer_id FROM near_txs),
days AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM tx),
counts AS (SELECT day, COUNT(*) AS n_tx, COUNT(DISTINCT signer_id) AS n FROM tx GROUP BY 1),
weeks AS (SELECT days.day, COUNT(DISTINCT signer_id) AS n FROM days JOIN tx ON tx.day BETWEEN days.day - 6 AND days.day GROUP BY 1),
firsts AS (SELECT day, COUNT(*) AS n FROM (SELECT signer_id, MIN(day) AS day FROM tx WHERE signer_id IS NOT NULL GROUP BY 1) GROUP BY 1),
swaps AS (SELECT CAST(block_timestamp AS DATE) AS day, SUM(COALESCE(amount_out_usd, amount_in_usd)) AS usd FROM dex_trades GROUP BY 1)
SELECT day, CAST(COALESCE((SELECT n_tx FROM counts c WHERE c.day = d.day), 0) AS BIGINT) AS n_tx,
       CAST(COALESCE((SELECT n FROM counts c WHERE c.day = d.day), 0) AS BIGINT) AS active_signers,
       CAST(COALESCE((SELECT n FROM weeks c WHERE c.day = d.day), 0) AS BIGINT) AS active_signers_7d,
       CAST(COALESCE((SELECT n FROM firsts c WHERE c.day = d.day), 0) AS BIGINT) AS new_signers,
       COALESCE((SELECT SUM(total) FROM daily_tx_fees c WHERE c.day = d.day), 0) AS total_fees,
       COALESCE((SELECT usd FROM swaps c WHERE c.day = d.day), 0) AS swap_usd,
       COALESCE((SELECT SUM(net_usd) FROM bridge_flows_by_platform c WHERE c.day = d.day), 0) AS bridge_net_usd,
       COALESCE((SELECT SUM(net_usd) FROM exchange_flows c WHERE c.day = d.day), 0) AS exchange_net_usd,
       COALESCE((SELECT SUM(total_price) FROM nft_platform_daily c WHERE c.day = d.day), 0) AS nft_volume,
       (SELECT arg_max(circulating, c.day) FROM circulating_supply c WHERE c.day <= d.day) AS usdq_supply
FROM days d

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
SELECT * FROM circulating

WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS day, token_address, symbol,
    CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'inbound'), 0)
       - COALESCE(SUM(amount) FILTER (WHERE direction = 'outbound'), 0) AS DOUBLE) AS daily_net_flow
  FROM bridge_moves WHERE succeeded GROUP BY 1, 2, 3)
SELECT *, SUM(daily_net_flow) OVER (PARTITION BY token_address, symbol ORDER BY day
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_circulation
FROM d

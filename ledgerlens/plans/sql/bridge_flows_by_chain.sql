WITH r AS (
  SELECT CAST(block_timestamp AS DATE) AS day, direction, amount_usd,
         CASE WHEN direction = 'inbound' THEN source_chain ELSE destination_chain END AS other_chain
  FROM bridge_moves WHERE succeeded AND amount_usd IS NOT NULL),
d AS (
  SELECT day, other_chain,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE direction = 'inbound'), 0) AS DOUBLE) AS inbound_usd,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE direction = 'outbound'), 0) AS DOUBLE) AS outbound_usd,
    SUM(amount_usd) AS total_volume_usd
  FROM r WHERE other_chain IS NOT NULL AND lower(other_chain) NOT LIKE '%null%' GROUP BY 1, 2)
SELECT *, inbound_usd - outbound_usd AS net_flow_usd FROM d

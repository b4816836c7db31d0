WITH c AS (
  SELECT CAST(block_timestamp AS DATE) AS day, method_name AS m, TRY_CAST((CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.amount') END) AS DECIMAL(38,0)) AS amt
  FROM near_actions
  WHERE action_name = 'FunctionCall' AND succeeded AND receiver_id = 'usdq.issuer.near' AND method_name IN ('ft_mint', 'ft_burn')),
d AS (
  SELECT day,
    CAST(COALESCE(SUM(amt) FILTER (WHERE m = 'ft_mint'), 0) AS DOUBLE) / 1e6 AS amount_mint,
    0.0 - CAST(COALESCE(SUM(amt) FILTER (WHERE m = 'ft_burn'), 0) AS DOUBLE) / 1e6 AS amount_burn
  FROM c GROUP BY 1)
SELECT day, 'usdq.issuer.near' AS token, amount_mint, amount_burn, amount_mint + amount_burn AS net_change FROM d

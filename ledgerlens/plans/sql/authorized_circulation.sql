WITH m AS (
  SELECT CAST(block_timestamp AS DATE) AS day, CAST(COALESCE(SUM(TRY_CAST((CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.amount') END) AS DECIMAL(38,0))), 0) AS DOUBLE) / 1e6 AS a
  FROM near_actions
  WHERE action_name = 'FunctionCall' AND succeeded AND receiver_id = 'usdq.issuer.near' AND method_name = 'ft_mint'
    AND signer_id = 'minter.usdq-issuer.near'
  GROUP BY 1),
f AS (
  SELECT CAST(block_timestamp AS DATE) AS day,
    COALESCE(SUM(amount) FILTER (WHERE to_address = 'treasury.usdq-issuer.near'), 0) AS i,
    COALESCE(SUM(amount) FILTER (WHERE from_address = 'treasury.usdq-issuer.near'), 0) AS o
  FROM ft_transfers WHERE contract_address = 'usdq.issuer.near' AND (to_address = 'treasury.usdq-issuer.near' OR from_address = 'treasury.usdq-issuer.near')
  GROUP BY 1),
authorized AS (
SELECT COALESCE(m.day, f.day) AS day, CAST(COALESCE(a, 0) AS DOUBLE) AS authorized_amount,
       CAST(COALESCE(i, 0) AS DOUBLE) AS treasury_inflow, CAST(COALESCE(o, 0) AS DOUBLE) AS treasury_outflow
FROM m FULL JOIN f ON m.day = f.day
WHERE NOT (COALESCE(a, 0) = 0 AND COALESCE(i, 0) = 0 AND COALESCE(o, 0) = 0)),
circ AS (
  SELECT day,
    SUM(authorized_amount) OVER w AS total_issued,
    SUM(treasury_inflow) OVER w AS total_treasury_in,
    SUM(treasury_outflow) OVER w AS total_treasury_out
  FROM authorized
  WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, total_issued - total_treasury_in + total_treasury_out AS circulating FROM circ

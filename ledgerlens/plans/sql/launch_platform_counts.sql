WITH c AS (
  SELECT DISTINCT 'token' AS kind, contract_address AS c FROM ft_transfers WHERE transfer_type = 'nep141'
  UNION
  SELECT DISTINCT 'nft' AS kind, nft_address AS c FROM nft_trades),
s AS (SELECT kind, string_split(c, '.') AS parts FROM c)
SELECT kind,
  CASE WHEN len(parts) < 2 OR parts[-2] = '' THEN 'independent developer' ELSE parts[-2] END AS platform,
  COUNT(*) AS n
FROM s GROUP BY 1, 2

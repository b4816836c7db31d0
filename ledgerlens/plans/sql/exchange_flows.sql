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
       round(i - o, 2) AS net_usd, round(i + o, 2) AS total_usd FROM d

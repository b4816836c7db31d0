WITH tokens(contract_address, token_name) AS (VALUES
  ('ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near', 'USDT.e'),
  ('9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near', 'USDC.e'),
  ('usdq.issuer.near', 'USDq')),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.contract_address ORDER BY block_timestamp, tx_hash, from_address,
         to_address, amount, block_id NULLS FIRST, symbol NULLS FIRST, amount_usd NULLS FIRST) AS rn
  FROM ft_transfers t WHERE t.contract_address IN (SELECT contract_address FROM tokens)
    AND t.block_timestamp < TIMESTAMP '2024-07-01')
SELECT contract_address, tx_hash, block_id, block_timestamp, from_address, to_address, symbol, amount, amount_usd
FROM r WHERE rn = 1

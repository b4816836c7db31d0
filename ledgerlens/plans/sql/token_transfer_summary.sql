WITH tokens(contract_address, token_name) AS (VALUES
  ('ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near', 'USDT.e'),
  ('9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near', 'USDC.e'),
  ('usdq.issuer.near', 'USDq'))
SELECT t.contract_address, k.token_name, MIN(t.block_timestamp) AS first_transfer,
       MIN(t.block_id) AS first_block_id, COUNT(*) AS total_transfers
FROM ft_transfers t JOIN tokens k ON t.contract_address = k.contract_address GROUP BY 1, 2
